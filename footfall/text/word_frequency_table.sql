WITH
-- include text/file_words.sql
SELECT
    word,
    count(*) AS count,
    count(DISTINCT file_id) AS file_count,
    row_number() OVER (ORDER BY count(*) DESC, word) AS place
FROM words
GROUP BY word
