SELECT term, count(DISTINCT document) AS doc_freq, count(*) AS term_freq
FROM (
    SELECT row_number() OVER () AS document, unnest(tokens) AS term
    FROM labelled_comments JOIN text_grams ON body = text
)
GROUP BY term
HAVING doc_freq >= 5
ORDER BY term_freq DESC, term
LIMIT 262144
