WITH months AS (
    SELECT subject, month, link_id, count(*) AS n_comments,
        least(avg(pos), avg(neg)) AS divisiveness
    FROM comment_subjects
    WHERE month IS NOT NULL AND link_id IS NOT NULL
    GROUP BY ALL
)
SELECT subject, month,
    row_number() OVER (PARTITION BY subject, month ORDER BY divisiveness DESC, link_id)::INT
        AS place,
    link_id, title, n_comments, divisiveness
FROM months LEFT JOIN thread_titles USING (link_id)
WHERE n_comments > 10 AND divisiveness > 0
QUALIFY place <= 10
