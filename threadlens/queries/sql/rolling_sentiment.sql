WITH calendar AS (
    SELECT subject, unnest(generate_series(min(date), max(date), INTERVAL 1 DAY))::DATE AS date
    FROM comment_subjects
    GROUP BY subject
)
SELECT d.subject, d.date, count(*) FILTER (c.date = d.date) AS n_day, count(c.date) AS n_window,
    avg(pos) AS sentiment_p, avg(neg) AS sentiment_n
FROM calendar AS d
LEFT JOIN comment_subjects AS c ON c.subject = d.subject AND c.date BETWEEN d.date - 6 AND d.date
GROUP BY ALL
