SELECT *
FROM (VALUES
    (1, 'demP', 'dem', 1, 0.2::DOUBLE),
    (2, 'demN', 'dem', -1, 0.25),
    (3, 'gopP', 'gop', 1, 0.2),
    (4, 'gopN', 'gop', -1, 0.25),
    (5, 'djtP', 'djt', 1, 0.2),
    (6, 'djtN', 'djt', -1, 0.25)
) AS t(ordinal, tag, subject, stance, threshold)
