SELECT tag,
    count(*) FILTER (flag = 1 AND label = 1) AS tp, count(*) FILTER (flag = 1 AND label = 0) AS fp,
    count(*) FILTER (flag = 0 AND label = 1) AS fn, count(*) FILTER (flag = 0 AND label = 0) AS tn,
    tp / nullif(tp + fp, 0) AS precision_score,
    tp / nullif(tp + fn, 0) AS recall_score,
    2 * tp / nullif(2 * tp + fp + fn, 0) AS f1_score
FROM tags LEFT JOIN judged_tags USING (tag)
GROUP BY tag
