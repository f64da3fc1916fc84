WITH contributions AS (
    SELECT tag, term, count(*) AS occurrences, count(*) * weight AS contribution
    FROM (
        SELECT tag, unnest(tokens) AS term
        FROM comment_tags JOIN text_grams ON body = text
        WHERE flag = 1
    )
    JOIN tag_weights USING (tag, term)
    WHERE weight > 0
    GROUP BY tag, term, weight
)
SELECT tag, row_number() OVER (PARTITION BY tag ORDER BY contribution DESC, term)::INT AS place,
    term, occurrences, contribution
FROM contributions
QUALIFY place <= 25
