WITH points AS (
    SELECT tag, 'comment' AS grain, score AS x, flag AS y FROM comment_tags
    UNION ALL
    SELECT tag, 'thread', score, average FROM thread_tags JOIN submissions ON id = link_id
)
SELECT tag, grain, count(x) AS n_points,
    CASE WHEN count(DISTINCT x) > 1 AND count(DISTINCT y) > 1 THEN corr(y, x) END AS correlation,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_slope(y, x) END AS slope,
    CASE WHEN count(DISTINCT x) > 1 THEN regr_intercept(y, x) END AS intercept
FROM (SELECT tag, unnest(['comment', 'thread']) AS grain FROM tags)
LEFT JOIN (SELECT * FROM points WHERE x IS NOT NULL) USING (tag, grain)
GROUP BY ALL
