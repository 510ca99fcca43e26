WITH
-- include sources/text_line_requests.sql
,
-- include sources/json_line_requests.sql
SELECT
    ip,
    coalesce(in_text, 0) AS text_count,
    coalesce(in_json, 0) AS json_count,
    text_count - json_count AS difference
FROM (SELECT ip, count(*) AS in_text FROM text_requests GROUP BY ip)
FULL JOIN (SELECT ip, count(*) AS in_json FROM requests GROUP BY ip) USING (ip)
WHERE ip NOT IN ('', '-') AND difference <> 0
