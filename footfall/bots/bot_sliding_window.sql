WITH
-- include sources/access_log_views.sql
,
windows AS (
    SELECT
        ip,
        request_time,
        count(*) OVER (PARTITION BY ip ORDER BY second RANGE 59 PRECEDING) AS sliding,
        count(*) OVER (PARTITION BY ip, minute_start) AS fixed
    FROM attributed
)
SELECT
    ip,
    max(sliding) AS peak_count,
    first(request_time ORDER BY sliding DESC, request_time) AS peak_at,
    max(fixed) AS fixed_peak,
    fixed_peak < 10 AS is_missed
FROM windows
GROUP BY ip
HAVING peak_count >= 10
