WITH
-- include text/file_words.sql
,
pairs AS (
    SELECT
        word AS first_word,
        lead(word) OVER (PARTITION BY file_id, line_no ORDER BY word_no) AS second_word
    FROM words
)
SELECT first_word, second_word, count(*) AS count
FROM pairs
WHERE second_word IS NOT NULL
GROUP BY ALL
ORDER BY count DESC, first_word, second_word
LIMIT 100
