SELECT id, body, author, author_flair_text, created_utc, score,
    link_id[4:13] AS link_id, parent_id[4:13] AS parent_id
FROM forum_comments
WHERE NOT contains(body, '/s') AND NOT contains(body, '&gt')
