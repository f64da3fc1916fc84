SELECT id, CASE WHEN body IS NOT NULL THEN coalesce(array_to_string(pieces, ' '), '') END AS clean
FROM forum_comments LEFT JOIN text_pieces ON body = text
