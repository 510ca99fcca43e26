WITH
-- include sources/access_log_views.sql
SELECT
    web_host,
    CASE
        WHEN delay < 0 THEN 'early'
        WHEN delay < 60 THEN 'minute'
        WHEN delay < 600 THEN 'ten_minutes'
        WHEN delay < 3600 THEN 'hour'
        WHEN delay < 86400 THEN 'day'
        ELSE 'later'
    END AS delay_class,
    count(*) AS request_count,
    max(delay) AS max_delay
FROM (
    SELECT web_host, floor((epoch_us(received_at) - second * 1000000) / 1000000)::BIGINT AS delay
    FROM timed
)
GROUP BY ALL
