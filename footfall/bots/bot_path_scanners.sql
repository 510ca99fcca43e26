WITH
-- include sources/access_log_views.sql
SELECT
    ip,
    hour_start,
    count(*) AS request_count,
    count(*) FILTER (status BETWEEN 400 AND 499) AS failed_count,
    count(DISTINCT path) FILTER (status BETWEEN 400 AND 499) AS failed_paths
FROM attributed
GROUP BY ALL
HAVING failed_paths >= 10
