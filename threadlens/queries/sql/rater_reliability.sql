-- By listing every pair of two raters of the same comment.
WITH final AS (
    SELECT * FROM label_ratings
    WHERE rater_id IS NOT NULL
    QUALIFY row_number() OVER (
        PARTITION BY rater_id, input_id ORDER BY rated_utc DESC NULLS LAST, rating_id DESC
    ) = 1
), readable AS (
    SELECT *
    FROM (
        SELECT rater_id, input_id, unnest(['dem', 'gop', 'djt']) AS subject,
            try_cast(unnest([labeldem, labelgop, labeldjt]) AS DOUBLE) AS rating
        FROM final
    )
    WHERE rating IN (-1, 0, 1)
), compared AS (
    SELECT a.rater_id, avg((a.rating = b.rating)::INT) AS agreement
    FROM readable AS a JOIN readable AS b USING (input_id, subject)
    WHERE a.rater_id <> b.rater_id
    GROUP BY a.rater_id, input_id, subject
)
SELECT rater_id, count(*) AS n_compared, avg(agreement) AS agreement
FROM compared
GROUP BY rater_id
