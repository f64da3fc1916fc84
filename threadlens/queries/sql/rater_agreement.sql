-- By listing every ordered pair of two ratings of the same comment.
WITH readable AS (
    SELECT *, row_number() OVER () AS rating_id,
        count(*) OVER (PARTITION BY input_id, subject) AS n_of_comment
    FROM (
        SELECT input_id, unnest(['dem', 'gop', 'djt']) AS subject,
            try_cast(unnest([labeldem, labelgop, labeldjt]) AS DOUBLE) AS rating
        FROM hand_labels
    )
    WHERE input_id IS NOT NULL AND rating IN (-1, 0, 1)
    QUALIFY n_of_comment > 1
), observed AS (
    SELECT subject, count(DISTINCT input_id) AS n_comments,
        count(DISTINCT a.rating_id) AS n_ratings,
        sum((a.rating = b.rating)::INT / (a.n_of_comment - 1)) / n_ratings AS agreement
    FROM readable AS a JOIN readable AS b USING (input_id, subject)
    WHERE a.rating_id <> b.rating_id
    GROUP BY subject
), expected AS (
    SELECT subject, sum(n * (n - 1)) / (sum(n) * (sum(n) - 1)) AS chance_agreement
    FROM (SELECT subject, rating, count(*) AS n FROM readable GROUP BY ALL)
    GROUP BY subject
)
SELECT *, (agreement - chance_agreement) / nullif(1 - chance_agreement, 0) AS alpha
FROM observed JOIN expected USING (subject)
