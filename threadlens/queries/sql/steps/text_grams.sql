-- `grams[n]` lists a text's n-grams, and `tokens` its features.
WITH words AS (
    SELECT text, list_transform(pieces, lambda piece:
        CASE WHEN piece NOT IN ('.', ',', '?', '!', ':', ';') THEN piece END) AS w
    FROM text_pieces
), lists AS (
    SELECT text, list_transform([
        w,
        list_transform(list_zip(w, w[2:]), lambda g: g[1] || '_' || g[2]),
        list_transform(list_zip(w, w[2:], w[3:]), lambda g: g[1] || '_' || g[2] || '_' || g[3])
    ], lambda candidates: list_filter(candidates, lambda gram: gram IS NOT NULL)) AS grams
    FROM words
)
SELECT text, grams, flatten(list_transform(grams, lambda g: if(len(g) = 0, [''], g))) AS tokens
FROM lists
