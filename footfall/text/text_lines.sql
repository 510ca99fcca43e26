WITH
-- include text/file_words.sql
SELECT file_id, line_no, line_text FROM lines
