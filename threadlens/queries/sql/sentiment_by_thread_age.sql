SELECT subject, least(48, greatest(-1, floor((created_utc - began) / 3600)))::INT AS age_hours,
    count(*) AS n_comments, avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM comment_subjects
JOIN (SELECT id AS link_id, min(created_utc) AS began FROM submissions GROUP BY id) USING (link_id)
WHERE created_utc IS NOT NULL AND began IS NOT NULL
GROUP BY ALL
