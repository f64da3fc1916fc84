SELECT id, tokens FROM prepared_comments JOIN text_grams ON body = text
