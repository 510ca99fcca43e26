WITH
-- include sources/access_log_views.sql
SELECT
    count(*) AS request_count,
    count(DISTINCT ip) AS ip_count,
    count(bytes_sent) AS sized_count,
    sum(bytes_sent)::BIGINT AS total_bytes,
    total_bytes // sized_count AS mean_bytes,
    min(request_time) AS first_seen,
    max(request_time) AS last_seen
FROM log
