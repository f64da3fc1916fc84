SELECT ['state_month', 'state', 'month', 'all'][1 + grouping(state_name, month)] AS grain,
    state_name AS state, month, count(*) AS n_comments, avg(COLUMNS('(.*)_pred')) AS '\1_share'
FROM dated_comments
JOIN text_flags ON body = text
JOIN state_names ON author_flair_text = state_name
WHERE month IS NOT NULL
GROUP BY CUBE (state_name, month)
HAVING count(*) > 0
