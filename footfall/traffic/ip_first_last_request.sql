WITH
-- include sources/access_log_views.sql
SELECT
    ip,
    first(request ORDER BY second, request_id) AS first_request,
    last(request ORDER BY second, request_id) AS last_request,
    max(second) - min(second) AS span_seconds,
    count(DISTINCT request_id) AS request_count
FROM (SELECT *, struct_pack(request_id, request_time, uri, status) AS request FROM attributed)
GROUP BY ip
