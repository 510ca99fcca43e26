WITH
tokens AS (
    SELECT lang, unnest(regexp_extract_all(text, '[\p{L}\p{M}\p{Nd}_]+')) AS token FROM documents
),
-- DuckDB maps letter by letter; Unicode has rules of its own for a dotted I and a final sigma.
counts AS (
    SELECT
        lang,
        lower(regexp_replace(replace(token, 'İ', 'i' || chr(775)), '(\p{L})Σ$', '\1ς')) AS word,
        count(*) AS count
    FROM tokens
    GROUP BY ALL
)
SELECT
    lang,
    (row_number() OVER (PARTITION BY lang ORDER BY count DESC, word))::INT AS place,
    word,
    count
FROM counts
QUALIFY place <= 50
