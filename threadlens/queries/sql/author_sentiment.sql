SELECT author, count(*) AS n_comments, count(DISTINCT link_id) AS n_threads,
    min(created_utc) AS first_utc, max(created_utc) AS last_utc,
    coalesce(sum(score), 0)::BIGINT AS total_score, avg(COLUMNS('(.*)_pred')) AS '\1_share'
FROM score_comments
WHERE author <> '[deleted]'
GROUP BY author
