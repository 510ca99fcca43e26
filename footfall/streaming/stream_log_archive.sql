WITH
-- include sources/access_log_views.sql
SELECT DISTINCT request_id, log_date, request_time, ip, uri, status FROM log
