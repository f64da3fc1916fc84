SELECT * EXCLUDE (body, text) FROM prepared_comments JOIN text_flags ON body = text
