WITH
-- include sources/access_log_views.sql
SELECT ip, minute_start, count(*) AS request_count
FROM attributed
WHERE epoch_us(received_at) - epoch_us(minute_start) < 660 * 1000000
GROUP BY ALL
HAVING request_count >= 10
