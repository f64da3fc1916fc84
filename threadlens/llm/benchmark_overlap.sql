WITH texts AS (
    SELECT false AS is_item, doc_id AS id, text FROM documents
    UNION ALL
    SELECT true, item_id, text FROM benchmark
), worded AS MATERIALIZED (
    SELECT row_number() OVER () AS row_id, is_item, id,
        regexp_extract_all(
            translate(
                coalesce(text, ''), 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'
            ),
            '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+'
        ) AS words
    FROM texts
), widths AS (
    SELECT DISTINCT least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0
), windows AS MATERIALIZED (
    SELECT row_id, is_item, id, width, unnest(range(1, len(words) - width + 2)) AS start,
        unnest([
            array_to_string(words[i:i + width - 1], ' ') FOR i IN range(1, len(words) - width + 2)
        ]) AS phrase
    FROM worded, widths
    WHERE NOT is_item OR width = least(len(words), 13)
), hits AS (
    SELECT doc.row_id, item.id::VARCHAR AS item_id,
        unnest(range(doc.start, doc.start + doc.width)) AS position
    FROM windows AS doc JOIN windows AS item USING (phrase)
    WHERE item.is_item AND NOT doc.is_item
), totals AS (
    SELECT row_id, count(DISTINCT position) AS hit_words, count(DISTINCT item_id) AS hit_items,
        string_agg(DISTINCT item_id, ',' ORDER BY item_id) AS items
    FROM hits
    GROUP BY row_id
)
SELECT id AS doc_id, len(words) AS n_words, coalesce(hit_words, 0) AS n_hit,
    coalesce(hit_items, 0) AS n_items, sha256(coalesce(items, '')) AS items_sha256,
    n_hit > 0 AND 20 * n_hit >= n_words AS contaminated
FROM worded LEFT JOIN totals USING (row_id)
WHERE NOT is_item
