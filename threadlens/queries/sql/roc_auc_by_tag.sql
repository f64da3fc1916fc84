-- The rank-sum form: tied rows share the mean of their ranks.
WITH ranked AS (
    SELECT tag, label,
        (rank() OVER by_margin + count(*) OVER by_margin) / 2 AS mean_rank
    FROM judged_tags
    WINDOW by_margin AS (PARTITION BY tag ORDER BY margin)
)
SELECT tag, count(*) FILTER (label = 1) AS n_positive, count(*) FILTER (label = 0) AS n_negative,
    (sum(mean_rank * label) - n_positive * (n_positive + 1) / 2)
        / nullif(n_positive * n_negative, 0) AS auc
FROM tags LEFT JOIN ranked USING (tag)
GROUP BY tag
