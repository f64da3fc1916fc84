WITH lists AS (
    SELECT month, unnest([1, 2, 3]) AS gram_size, unnest(grams) AS terms
    FROM dated_comments JOIN text_grams ON body = text
)
SELECT month, gram_size, count(term) AS n_tokens, count(doc_freq) AS n_known,
    count(DISTINCT term) FILTER (doc_freq IS NULL) AS n_unknown_terms,
    n_known / nullif(n_tokens, 0) AS coverage
FROM (SELECT month, gram_size, unnest(list_append(terms, NULL)) AS term FROM lists)
LEFT JOIN labelled_vocabulary USING (term)
GROUP BY month, gram_size
