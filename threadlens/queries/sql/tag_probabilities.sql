SELECT id, probabilities.* EXCLUDE (text)
FROM prepared_comments
JOIN (
    SELECT text,
        max(probability) FILTER (tag = 'demP') AS demp_prob,
        max(probability) FILTER (tag = 'demN') AS demn_prob,
        max(probability) FILTER (tag = 'gopP') AS gopp_prob,
        max(probability) FILTER (tag = 'gopN') AS gopn_prob,
        max(probability) FILTER (tag = 'djtP') AS djtp_prob,
        max(probability) FILTER (tag = 'djtN') AS djtn_prob
    FROM text_margins
    GROUP BY text
) AS probabilities ON body = text
