WITH later AS (
    SELECT id, body AS later_body, retrieved_on AS later_on
    FROM comment_recrawls
    QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
)
SELECT subject,
    CASE
        WHEN later_body = body THEN 'unchanged'
        WHEN coalesce(later_body, '[deleted]') = '[deleted]' THEN 'deleted'
        WHEN later_body = '[removed]' THEN 'removed'
        ELSE 'edited'
    END AS fate,
    count(*) AS n_comments, avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM latest_comments JOIN later USING (id) JOIN text_subjects ON body = text
WHERE is_scored AND later_on > retrieved_on
GROUP BY ALL
