SELECT subject, score, count(*) AS n_comments, avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM comment_subjects
GROUP BY ALL
