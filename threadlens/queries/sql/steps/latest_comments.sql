SELECT *, coalesce(NOT contains(body, '/s') AND NOT contains(body, '&gt'), false) AS is_scored
FROM forum_comments
QUALIFY row_number() OVER (PARTITION BY id ORDER BY retrieved_on DESC) = 1
