SELECT id, terms, counts FROM prepared_comments JOIN text_counts ON body = text
