SELECT id AS link_id, min(title) AS title FROM submissions GROUP BY id
