WITH stances AS (
    SELECT id, parent_id, subject,
        CASE WHEN pos = 1 AND neg = 1 THEN 'mixed' WHEN pos = 1 THEN 'positive'
            WHEN neg = 1 THEN 'negative' ELSE 'none' END AS stance
    FROM latest_comments JOIN text_subjects ON body = text
    WHERE is_scored
)
SELECT p.subject, p.stance AS parent_stance, r.stance AS reply_stance, count(*) AS n_pairs,
    count(*) / sum(count(*)) OVER (PARTITION BY p.subject, p.stance) AS share
FROM stances AS r
JOIN stances AS p ON r.parent_id = 't1_' || p.id AND r.id <> p.id AND r.subject = p.subject
GROUP BY p.subject, p.stance, r.stance
