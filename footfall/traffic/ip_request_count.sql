WITH
-- include sources/json_line_requests.sql
SELECT ip, count(*) AS count FROM requests GROUP BY ip ORDER BY count DESC, ip NULLS FIRST LIMIT 50
