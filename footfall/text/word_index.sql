WITH
-- include text/file_words.sql
SELECT word, file_id, count(*) AS count, list_sort(list(DISTINCT line_no)) AS line_numbers
FROM words
GROUP BY ALL
