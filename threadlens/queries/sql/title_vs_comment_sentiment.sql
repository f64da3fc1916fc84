SELECT t.tag, flag = 1 AS title_flagged, count(*) AS n_threads,
    sum(n_comments)::BIGINT AS n_comments, sum(n_flagged) / sum(n_comments) AS comment_share,
    avg(average) AS mean_thread_share
FROM thread_tags AS t
JOIN thread_titles USING (link_id)
JOIN text_margins AS m ON m.text = title AND m.tag = t.tag
GROUP BY ALL
