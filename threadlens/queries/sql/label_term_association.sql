WITH holding AS (
    SELECT tag, term, count(*) FILTER (label = 1) AS a, count(*) FILTER (label = 0) AS b
    FROM (
        SELECT tag, label, unnest(list_distinct(tokens)) AS term
        FROM label_tags JOIN text_grams ON body = text
    )
    JOIN labelled_vocabulary USING (term)
    GROUP BY ALL
), cells AS (
    SELECT *, (ones - a)::DOUBLE AS c, (n - ones - b)::DOUBLE AS d
    FROM holding
    JOIN (SELECT tag, count(*) AS n, sum(label) AS ones FROM label_tags GROUP BY tag) USING (tag)
)
SELECT tag, term, a AS n_positive, b AS n_negative,
    n * pow(a * d - b * c, 2) / nullif((a + b) * (c + d) * (a + c) * (b + d), 0) AS chi_square,
    sign(a * d - b * c)::INT AS direction
FROM cells
