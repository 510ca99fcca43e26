WITH
-- include sources/access_log_views.sql
,
hours AS (
    SELECT
        hour_start,
        sum(requests)::BIGINT AS request_count,
        first(ip ORDER BY requests DESC, ip) FILTER (ip IS NOT NULL) AS top_ip
    FROM (SELECT hour_start, ip, count(*) AS requests FROM timed GROUP BY ALL)
    GROUP BY hour_start
)
SELECT
    hour_start,
    request_count,
    median(request_count) OVER (PARTITION BY hour(hour_start)) AS usual_count,
    request_count > 2 * usual_count AS is_spike,
    top_ip
FROM hours
