-- One row per labelled comment and tag.
SELECT id, body, tag, label, rating
FROM (
    SELECT id, body, unnest(range(1, 7)) AS ordinal,
        unnest([demp, demn, gopp, gopn, djtp, djtn]) AS label,
        unnest([labeldem, labeldem, labelgop, labelgop, labeldjt, labeldjt]) AS rating
    FROM labelled_comments
)
JOIN tags USING (ordinal)
