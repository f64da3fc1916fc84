SELECT text, subject, max(flag) FILTER (stance = 1) AS pos, max(flag) FILTER (stance = -1) AS neg
FROM text_margins
GROUP BY ALL
