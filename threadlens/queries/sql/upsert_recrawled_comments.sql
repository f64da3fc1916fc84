WITH fetches AS (
    SELECT *, 1 AS crawl FROM forum_comments UNION ALL SELECT *, 2 FROM comment_recrawls
)
SELECT * EXCLUDE (crawl),
    CASE WHEN crawl = 1 THEN 'unchanged' WHEN min(crawl) OVER (PARTITION BY id) = 1 THEN 'updated'
        ELSE 'inserted' END AS change
FROM fetches
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC, crawl) = 1
