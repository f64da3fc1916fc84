-- One row per prepared comment and tag.
SELECT * EXCLUDE (text) FROM dated_comments JOIN text_margins ON body = text
