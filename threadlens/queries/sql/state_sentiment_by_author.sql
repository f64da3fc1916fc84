WITH homes AS (
    SELECT author, state_name AS state
    FROM prepared_comments
    JOIN state_names ON lower(trim(author_flair_text, ' :')) = lower(state_name)
    WHERE author <> '[deleted]' AND strlen(author_flair_text) = length(author_flair_text)
    GROUP BY author, state_name
    QUALIFY row_number() OVER (PARTITION BY author ORDER BY count(*) DESC, state_name) = 1
)
SELECT tag, state, count(*) AS n_authors, avg(share) AS sentiment
FROM (SELECT tag, author, avg(flag) AS share FROM comment_tags GROUP BY ALL)
JOIN homes USING (author)
GROUP BY ALL
