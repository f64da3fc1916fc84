-- The non-blank lines of both JSON dumps; `document` is null unless the line is one object.
SELECT *, CASE WHEN json_valid(raw_line) AND json_type(try_cast(raw_line AS JSON)) = 'OBJECT'
        THEN raw_line END AS document
FROM (
    SELECT 'comments' AS source, * FROM comment_lines
    UNION ALL
    SELECT 'submissions', * FROM submission_lines
)
WHERE NOT regexp_full_match(raw_line, ' *\r?')
