WITH grid AS (
    SELECT tag, unnest(range(1, 100))::INT AS threshold_pct FROM tags
), corpus AS (
    SELECT tag, threshold_pct, avg((probability > threshold_pct / 100)::INT) AS corpus_share
    FROM grid LEFT JOIN comment_tags USING (tag)
    GROUP BY ALL
), quality AS (
    SELECT tag, threshold_pct,
        avg(label) FILTER (probability > threshold_pct / 100) AS precision_score,
        avg((probability > threshold_pct / 100)::INT) FILTER (label = 1) AS recall_score
    FROM grid LEFT JOIN judged_tags USING (tag)
    GROUP BY ALL
)
SELECT * FROM corpus JOIN quality USING (tag, threshold_pct)
