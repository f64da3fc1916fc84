SELECT subject, link_id, score, avg_pos, avg_neg
FROM (
    SELECT subject, link_id, avg(pos) AS avg_pos, avg(neg) AS avg_neg
    FROM comment_subjects
    GROUP BY ALL
)
JOIN submissions ON id = link_id
