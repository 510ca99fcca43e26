WITH
-- include sources/json_file_requests.sql
,
time_texts AS (SELECT time_text FROM requests),
-- include functions/readable_times.sql
SELECT
    ip,
    strftime(make_timestamp(second * 1000000), '%Y-%m-%d %H:%M') AS minute_bucket,
    count(*) AS request_count
FROM requests LEFT JOIN readable_times USING (time_text)
GROUP BY ALL
HAVING request_count >= 10
ORDER BY request_count DESC, ip NULLS FIRST, minute_bucket NULLS FIRST
LIMIT 100
