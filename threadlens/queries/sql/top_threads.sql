SELECT tag, min_comments, link_id, title, average
FROM (
    SELECT *
    FROM (SELECT *, unnest([1, 10]) AS min_comments FROM thread_tags)
    WHERE n_comments > min_comments
    QUALIFY row_number() OVER (PARTITION BY tag, min_comments ORDER BY average DESC, link_id) <= 10
)
JOIN submissions ON id = link_id
