SELECT tag, state_name AS state, count(*) AS n_comments, avg(flag) AS sentiment
FROM comment_tags JOIN state_names ON author_flair_text = state_name
GROUP BY ALL
