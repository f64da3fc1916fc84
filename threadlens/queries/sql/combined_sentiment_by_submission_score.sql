SELECT link_id, score, avg_pos, avg_neg
FROM (
    SELECT link_id, 2 * avg(pos) AS avg_pos, 2 * avg(neg) AS avg_neg
    FROM comment_subjects
    WHERE subject IN ('djt', 'gop')
    GROUP BY ALL
)
JOIN submissions ON id = link_id
