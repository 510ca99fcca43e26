WITH
-- include sources/access_log_views.sql
,
flagged AS (
    SELECT *, minute_start - to_minutes(row_number() OVER (PARTITION BY ip ORDER BY minute_start))
        AS episode
    FROM rates
    WHERE request_count >= 10
)
SELECT
    ip,
    min(minute_start) AS first_minute,
    max(minute_start) AS last_minute,
    count(*) AS minute_count,
    sum(flagged.request_count)::BIGINT AS request_count,
    max(flagged.request_count) AS peak_count
FROM flagged
GROUP BY ip, episode
