SELECT source, line_id, file_name, if(document IS NULL, 'unreadable', 'no_id') AS reason, raw_line
FROM json_lines
WHERE (document ->> 'id') IS NULL
UNION ALL
SELECT 'labels', line_id, file_name, 'no_id', raw_line FROM label_records WHERE fields[1] IS NULL
