WITH
-- include sources/json_line_requests.sql
,
time_texts AS (SELECT time_text FROM requests),
-- include functions/readable_times.sql
SELECT
    ip,
    strftime(make_timestamp(second * 1000000), '%Y-%m-%d %H:%M') AS minute_bucket,
    count(*) AS request_count
FROM requests JOIN readable_times USING (time_text)
WHERE ip IS NOT NULL
GROUP BY ALL
HAVING request_count >= 10
