WITH months AS (
    SELECT month, count(*) AS n_rows FROM dated_comments GROUP BY month
), counts AS (
    SELECT month, term, count(*) AS n
    FROM (
        SELECT month, unnest(list_distinct(tokens)) AS term
        FROM dated_comments JOIN text_grams ON body = text
    )
    WHERE term <> ''
    GROUP BY ALL
), changes AS (
    SELECT c.month, c.term, c.n AS n_now, coalesce(b.n, 0) AS n_before,
        n_now / (n_before + 1) * earlier.n_rows / later.n_rows AS growth
    FROM counts AS c
    JOIN months AS later ON later.month = c.month
    JOIN months AS earlier ON earlier.month = c.month - INTERVAL 1 MONTH
    LEFT JOIN counts AS b ON b.month = earlier.month AND b.term = c.term
    WHERE c.n >= 5
)
SELECT month,
    row_number() OVER (PARTITION BY month ORDER BY n_now / (n_before + 1) DESC, term)::INT AS place,
    term, n_now, n_before, growth
FROM changes
QUALIFY place <= 20
