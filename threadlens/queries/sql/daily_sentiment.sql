SELECT subject, date, count(*) AS n_comments, avg(pos) AS sentiment_p, avg(neg) AS sentiment_n
FROM comment_subjects
GROUP BY ALL
