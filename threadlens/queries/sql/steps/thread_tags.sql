SELECT tag, link_id, count(*) AS n_comments, sum(flag) AS n_flagged, avg(flag) AS average
FROM comment_tags
WHERE link_id IS NOT NULL
GROUP BY ALL
