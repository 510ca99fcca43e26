WITH
-- include sources/access_log_views.sql
,
requests AS (
    SELECT DISTINCT request_id, ip, bytes_sent, coalesce(log_date, received_at::DATE) AS log_date
    FROM (SELECT * REPLACE (make_timestamp(epoch_us(received_at)) AS received_at) FROM log)
),
today AS (SELECT make_timestamp(epoch_us(max(received_at)))::DATE FROM access_log)
SELECT
    log_date,
    if((FROM today) - log_date >= 7, 'summary', 'detail') AS tier,
    if((FROM today) - log_date >= 7, count(DISTINCT [ip]), count(*)) AS stored_rows,
    count(*) AS request_count,
    count(DISTINCT ip) AS ip_count,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM requests
GROUP BY log_date
