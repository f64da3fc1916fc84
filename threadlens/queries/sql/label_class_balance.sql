WITH conflicts AS (
    SELECT tag, id FROM label_tags GROUP BY ALL HAVING min(label) < max(label)
)
SELECT tag, count(label) AS n_rows, count(*) FILTER (label = 1) AS n_positive,
    n_rows - count(*) FILTER (try_cast(rating AS DOUBLE) IN (-1, 0, 1)) AS n_invalid,
    (SELECT count(*) FROM conflicts WHERE conflicts.tag = tags.tag) AS n_conflicting,
    n_positive > 0 AND n_positive < n_rows AS trainable
FROM tags LEFT JOIN label_tags USING (tag)
GROUP BY tags.tag
