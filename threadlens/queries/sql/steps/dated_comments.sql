SELECT *, DATE '1970-01-01' + floor(created_utc / 86400)::INT AS date,
    date_trunc('month', date)::DATE AS month
FROM prepared_comments
