WITH rated AS (
    SELECT id, body, labeldem, labelgop, labeldjt,
        coalesce(try_cast(labeldem AS DOUBLE), 0) AS dem,
        coalesce(try_cast(labelgop AS DOUBLE), 0) AS gop,
        coalesce(try_cast(labeldjt AS DOUBLE), 0) AS djt
    FROM prepared_comments JOIN hand_labels ON id = input_id
)
SELECT id, body, labeldem, labelgop, labeldjt,
    (dem = 1)::INT AS demp, (dem = -1)::INT AS demn,
    (gop = 1)::INT AS gopp, (gop = -1)::INT AS gopn,
    (djt = 1)::INT AS djtp, (djt = -1)::INT AS djtn
FROM rated
