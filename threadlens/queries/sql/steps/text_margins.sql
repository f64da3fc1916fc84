WITH sums AS (
    SELECT text, tag, sum(weight) AS total
    FROM (SELECT text, unnest(tokens) AS term FROM text_grams)
    JOIN tag_weights USING (term)
    GROUP BY ALL
)
SELECT text, tag, subject, stance,
    coalesce(intercept, 0) + coalesce(total, 0) AS margin,
    1 / (1 + exp(-margin)) AS probability,
    (probability > threshold)::DOUBLE AS flag
FROM (SELECT text, unnest(range(1, 7)) AS ordinal FROM texts)
JOIN tags USING (ordinal)
LEFT JOIN tag_intercepts USING (tag)
LEFT JOIN sums USING (text, tag)
