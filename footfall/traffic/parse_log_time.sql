WITH
-- include sources/access_log_views.sql
SELECT
    request_id,
    request_time,
    offset_minutes,
    strftime(request_time, '%Y-%m-%d %H:%M') AS minute_bucket
FROM log
