SELECT tag, state, sentiment, 1 - sqrt(sentiment) AS intensity
FROM (SELECT state_name AS state, unnest(range(1, 7)) AS ordinal FROM state_names)
JOIN tags USING (ordinal)
LEFT JOIN state_sentiment USING (tag, state)
