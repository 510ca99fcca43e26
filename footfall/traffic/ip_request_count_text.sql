WITH
-- include sources/text_line_requests.sql
SELECT ip, count(*) AS count, 'ip : ' || ip || ' count : ' || count(*) AS label
FROM text_requests
GROUP BY ip
ORDER BY count DESC, ip
LIMIT 50
