-- One row per prepared comment and subject.
SELECT * EXCLUDE (text, body) FROM dated_comments JOIN text_subjects ON body = text
