-- Every distinct text that some query cleans.
SELECT DISTINCT text
FROM (
    SELECT body AS text FROM forum_comments
    UNION ALL SELECT body FROM comment_recrawls
    UNION ALL SELECT title FROM submissions
    UNION ALL SELECT document ->> 'body' FROM json_lines
)
WHERE text IS NOT NULL
