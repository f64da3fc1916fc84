WITH shares AS (SELECT * FROM state_sentiment JOIN tags USING (tag))
SELECT a.tag AS tag_a, b.tag AS tag_b, state, abs(a.sentiment - b.sentiment) AS sentiment
FROM shares AS a JOIN shares AS b USING (state)
WHERE a.ordinal < b.ordinal
