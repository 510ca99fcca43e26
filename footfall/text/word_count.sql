WITH
-- include text/file_words.sql
SELECT word, count(*) AS count, 'word : ' || word || ' count : ' || count(*) AS label
FROM words
GROUP BY word
ORDER BY count DESC, word
LIMIT 50
