SELECT host, count(DISTINCT link_id) AS n_threads, count(*) AS n_comments,
    avg(COLUMNS('(.*)_pred')) AS '\1_share'
FROM score_comments
JOIN (
    SELECT id AS link_id, min(regexp_replace(lower(link_host), '^www\.', '')) AS host
    FROM submissions
    GROUP BY id
) USING (link_id)
WHERE host IS NOT NULL
GROUP BY host
