SELECT tag, term, weight
FROM (
    SELECT term, unnest(range(1, 7)) AS ordinal,
        unnest([demp_weight, demn_weight, gopp_weight, gopn_weight, djtp_weight, djtn_weight])
            AS weight
    FROM term_weights
)
JOIN tags USING (ordinal)
