SELECT subject, cohort, month, count(DISTINCT author) AS n_authors, count(*) AS n_comments,
    avg(pos) AS avg_pos, avg(neg) AS avg_neg
FROM (
    SELECT *, min(month) OVER (PARTITION BY author) AS cohort
    FROM comment_subjects
    WHERE author <> '[deleted]' AND month IS NOT NULL
)
GROUP BY ALL
