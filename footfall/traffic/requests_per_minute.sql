WITH
-- include sources/access_log_views.sql
,
minutes AS (
    SELECT log_date + to_minutes(unnest(range(1440))) AS minute_start
    FROM (SELECT DISTINCT log_date FROM timed)
)
SELECT
    minute_start,
    count(request_id) AS request_count,
    count(DISTINCT ip) AS ip_count,
    count(*) FILTER (status BETWEEN 500 AND 599) AS error_count
FROM minutes LEFT JOIN timed USING (minute_start)
GROUP BY minute_start
