WITH
-- include text/file_words.sql
,
scored AS (
    SELECT
        *,
        count(*) OVER (PARTITION BY word) AS file_count,
        count * ln(files / file_count) AS score
    FROM (
        SELECT file_id, word, count(*) AS count, (SELECT count(*) FROM text_files) AS files
        FROM words
        GROUP BY file_id, word
    )
)
SELECT
    file_id,
    (row_number() OVER (PARTITION BY file_id ORDER BY round(score, 6) DESC, word))::INT AS place,
    word,
    count,
    file_count,
    score
FROM scored
QUALIFY place <= 10
