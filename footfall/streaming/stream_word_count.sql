WITH
-- include text/file_words.sql
SELECT word, count(*) AS count FROM words GROUP BY word
