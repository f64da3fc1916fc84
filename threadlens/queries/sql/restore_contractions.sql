WITH restored_texts AS (
    SELECT text, string_agg(coalesce(restored, bare), ' ' ORDER BY place) AS restored_text,
        count(restored) AS n_restored
    FROM (
        SELECT text, unnest(pieces) AS bare, generate_subscripts(pieces, 1) AS place
        FROM text_pieces
    )
    LEFT JOIN contractions USING (bare)
    GROUP BY text
)
SELECT id, coalesce(restored_text, '') AS restored_text, coalesce(n_restored, 0)::INT AS n_restored
FROM prepared_comments LEFT JOIN restored_texts ON body = text
