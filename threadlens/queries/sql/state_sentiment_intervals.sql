WITH voices AS (
    SELECT tag, state_name AS state, count(*) AS n, sum(flag) AS flagged,
        sum(sum(flag)) OVER whole_state / sum(count(*)) OVER whole_state AS sentiment
    FROM comment_tags JOIN state_names ON author_flair_text = state_name
    GROUP BY tag, state_name, if(author <> '[deleted]', 'author ' || author, 'comment ' || id)
    WINDOW whole_state AS (PARTITION BY tag, state_name)
)
SELECT tag, state, sum(n)::BIGINT AS n_comments, count(*) AS n_voices, sentiment,
    1.96 * sqrt(n_voices / nullif(n_voices - 1, 0) * sum((flagged - sentiment * n) ^ 2))
        / n_comments AS margin_of_error
FROM voices
GROUP BY tag, state, sentiment
