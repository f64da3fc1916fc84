WITH outcomes AS (
    SELECT date_trunc('month', DATE '1970-01-01' + floor(created_utc / 86400)::INT)::DATE AS month,
        CASE WHEN body IS NULL THEN 'null_body'
            WHEN contains(body, '&gt') THEN 'quote'
            WHEN regexp_matches(body, '(^|[ \t\r\n])/s($|[^A-Za-z0-9])') THEN 'sarcasm'
            WHEN contains(body, '/s') THEN 'accidental'
            ELSE 'kept' END AS outcome
    FROM forum_comments
)
SELECT month, outcome, count(*) AS n_comments,
    count(*) / sum(count(*)) OVER (PARTITION BY month) AS share
FROM outcomes
GROUP BY month, outcome
