-- Cleaning, token by token. DuckDB lowers letter by letter, so the two letters whose lower case
-- needs more than that are handled first.
WITH spaced AS (
    SELECT text, regexp_replace(text, '[\t-\r\x1c-\x1f\x{85}\p{Z}]', ' ', 'g') AS plain FROM texts
), unlinked AS (
    SELECT text, regexp_replace(
        regexp_replace(plain, '\[([^\]]*)\]\([^)]*\)', '\1', 'g'), 'http\S+\.\S+', '', 'g'
    ) AS plain
    FROM spaced
), lowered AS (
    SELECT text, lower(regexp_replace(
        replace(plain, 'İ', 'i' || chr(775)),
        '(\pL[''.:’]*)Σ([''.:’]*(?:[^\pL''.:’]|$))', '\1ς\2', 'g'
    )) AS plain
    FROM unlinked
), cut AS (
    SELECT text, list_transform(string_split(plain, ' '), lambda token: regexp_extract(
        token,
        '^([.,?!:;*(){}\[\]<>/+=_~`''"@#$%^&]*)(.*?)([.,?!:;*(){}\[\]<>/+=_~`''"@#$%^&]*)$',
        ['before', 'core', 'after']
    )) AS tokens
    FROM lowered
)
SELECT text, list_filter(flatten(list_transform(tokens, lambda token:
    regexp_extract_all(token.before, '[.,?!:;]')
    || [token.core]
    || regexp_extract_all(token.after, '[.,?!:;]')
)), lambda piece: piece <> '') AS pieces
FROM cut
