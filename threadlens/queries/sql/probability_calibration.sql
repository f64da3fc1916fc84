SELECT tag, least(floor(probability * 10), 9)::INT AS bin, count(*) AS n_rows,
    avg(probability) AS mean_probability, avg(label) AS positive_rate,
    avg(pow(probability - label, 2)) AS brier
FROM judged_tags
GROUP BY ALL
