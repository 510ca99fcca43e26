WITH
-- include sources/access_log_views.sql
SELECT
    ip,
    min(minute_start) AS first_flagged,
    max(minute_start) AS last_flagged,
    count(*) AS flagged_minutes,
    max(requests) AS peak_count
FROM (SELECT ip, minute_start, count(DISTINCT request_id) AS requests FROM attributed GROUP BY ALL)
WHERE requests >= 10
GROUP BY ip
