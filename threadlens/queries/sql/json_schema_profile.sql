WITH objects AS (
    SELECT source, line_id, document, count(*) OVER (PARTITION BY source) AS n_objects
    FROM json_lines
    WHERE document IS NOT NULL
), fields AS (
    SELECT source, line_id, n_objects, key AS field_name, arg_max(type, id) AS written_as
    FROM objects, json_each(document)
    GROUP BY ALL
)
SELECT source, field_name,
    CASE WHEN written_as = 'VARCHAR' THEN 'string'
        WHEN written_as IN ('BOOLEAN', 'NULL', 'OBJECT', 'ARRAY') THEN lower(written_as)
        ELSE 'number' END AS json_type,
    count(*) AS n_lines, count(*) / max(n_objects) AS share
FROM fields
GROUP BY ALL
