-- The vocabulary terms of each text, and how often each occurs.
WITH known AS (
    SELECT text, term, count(*)::INT AS n
    FROM (SELECT text, unnest(tokens) AS term FROM text_grams)
    JOIN labelled_vocabulary USING (term)
    GROUP BY ALL
), lists AS (
    SELECT text, list(term ORDER BY term) AS terms, list(n ORDER BY term) AS counts
    FROM known
    GROUP BY text
)
SELECT text, coalesce(terms, []) AS terms, coalesce(counts, []) AS counts
FROM texts LEFT JOIN lists USING (text)
