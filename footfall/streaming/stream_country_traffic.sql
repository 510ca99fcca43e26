WITH
-- include geo/located_log.sql
SELECT
    hour_start,
    country,
    count(*) AS request_count,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM located_log
GROUP BY ALL
