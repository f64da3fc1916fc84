SELECT tag, month, n_comments, raw_share,
    CASE WHEN hits > alarms THEN least(1, greatest(0, (raw_share - alarms) / (hits - alarms))) END
        AS corrected_share
FROM (
    SELECT tag, month, count(*) AS n_comments, avg(flag) AS raw_share FROM comment_tags GROUP BY ALL
)
JOIN (
    SELECT tag, recall_score AS hits, fp / nullif(fp + tn, 0) AS alarms FROM flag_confusion
) USING (tag)
