WITH
-- include sources/text_line_requests.sql
SELECT ip, count(*) AS count FROM text_requests GROUP BY ip
