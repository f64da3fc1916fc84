SELECT tag, min_comments,
    row_number() OVER (PARTITION BY tag, min_comments ORDER BY average DESC, link_id)::INT AS place,
    link_id, title, n_comments, average
FROM (SELECT *, unnest([1, 10]) AS min_comments FROM thread_tags)
JOIN thread_titles USING (link_id)
WHERE n_comments > min_comments
QUALIFY place <= 10
