WITH RECURSIVE beneath AS (
    SELECT id AS top, id, 0 AS steps FROM reply_depth WHERE depth IS NOT NULL
    UNION ALL
    SELECT top, child.id, steps + 1
    FROM beneath JOIN latest_comments AS child ON child.parent_id = 't1_' || beneath.id
)
SELECT top AS id, count(*) AS n_descendants, max(steps) AS height, count(text) AS n_scored,
    coalesce(sum(COLUMNS('(.*)_pred')), 0)::BIGINT AS '\1_count'
FROM beneath
JOIN latest_comments USING (id)
LEFT JOIN text_flags ON if(is_scored, body, NULL) = text
WHERE steps > 0
GROUP BY top
