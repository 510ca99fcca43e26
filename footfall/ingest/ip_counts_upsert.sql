WITH
-- include sources/access_log_views.sql
SELECT
    log_date,
    ip,
    count(DISTINCT request_id) AS request_count,
    min(request_time) AS first_seen,
    max(request_time) AS last_seen
FROM log
GROUP BY ALL
