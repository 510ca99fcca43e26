WITH
-- include sources/access_log_views.sql
SELECT
    ip,
    minute_start,
    strftime(clock, '%Y-%m-%d %H:%M') AS local_minute,
    date_diff('minute', minute_start, clock)::INT AS offset_minutes,
    request_count
FROM (SELECT *, timezone('Europe/Berlin', timezone('UTC', minute_start)) AS clock FROM rates)
WHERE request_count >= 10
