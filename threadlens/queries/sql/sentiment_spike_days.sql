WITH days AS (
    SELECT tag, date, count(*) AS n_comments, sum(flag) AS n_flagged, avg(flag) AS share
    FROM comment_tags
    GROUP BY ALL
), compared AS (
    SELECT d.tag, d.date, d.n_comments, d.share, sum(b.n_flagged) / sum(b.n_comments) AS baseline
    FROM days AS d JOIN days AS b ON b.tag = d.tag AND b.date BETWEEN d.date - 28 AND d.date - 1
    GROUP BY ALL
), leaders AS (
    SELECT tag, date, link_id
    FROM comment_tags
    WHERE flag = 1 AND link_id IS NOT NULL
    GROUP BY tag, date, link_id
    QUALIFY row_number() OVER (PARTITION BY tag, date ORDER BY count(*) DESC, link_id) = 1
)
SELECT tag, date, n_comments, share, baseline,
    (share - baseline) / sqrt(baseline * (1 - baseline) / n_comments) AS z, link_id, title
FROM compared LEFT JOIN leaders USING (tag, date) LEFT JOIN thread_titles USING (link_id)
WHERE n_comments > 10 AND baseline > 0 AND baseline < 1 AND round(z, 6) > 3
