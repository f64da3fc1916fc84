SELECT id, demp, demn, gopp, gopn, djtp, djtn, len(terms)::INT AS n_terms,
    coalesce(list_sum(counts), 0)::BIGINT AS n_tokens, terms
FROM labelled_comments JOIN text_counts ON body = text
