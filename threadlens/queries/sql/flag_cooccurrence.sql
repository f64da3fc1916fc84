WITH pairs AS (
    SELECT a.tag AS tag_a, b.tag AS tag_b, a.ordinal AS i, b.ordinal AS j
    FROM tags AS a JOIN tags AS b ON a.ordinal < b.ordinal
), patterns AS (
    SELECT [demp_pred, demn_pred, gopp_pred, gopn_pred, djtp_pred, djtn_pred] AS flags
    FROM score_comments
)
SELECT tag_a, tag_b, count(*) FILTER (flags[i] = 1) AS n_a, count(*) FILTER (flags[j] = 1) AS n_b,
    count(*) FILTER (flags[i] = 1 AND flags[j] = 1) AS n_both,
    nullif(corr(flags[i], flags[j]), 'NaN') AS phi
FROM pairs LEFT JOIN patterns ON true
GROUP BY ALL
