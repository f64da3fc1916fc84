SELECT subject, state_name AS state, abs(avg(pos) - avg(neg)) AS sentiment
FROM comment_subjects JOIN state_names ON author_flair_text = state_name
GROUP BY ALL
