-- The label lines other than blanks and headers, with their first four fields.
WITH lines AS (
    SELECT *, regexp_replace(raw_line, '\r$', '') AS line FROM label_lines
)
SELECT line_id, file_name, raw_line, list_transform(
    regexp_extract_all(',' || line, ',("(?:[^"]|"")*"?|[^,]*)', 1),
    lambda field: nullif(
        if(field[1] = '"', replace(regexp_extract(field, '^"((?:[^"]|"")*)', 1), '""', '"'), field),
        ''
    )
) AS fields
FROM lines
WHERE trim(line, ' ') <> '' AND line <> 'Input_id,labeldem,labelgop,labeldjt'
