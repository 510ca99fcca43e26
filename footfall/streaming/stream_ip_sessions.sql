WITH
-- include sources/access_log_views.sql
,
gaps AS (
    SELECT *, second - lag(second) OVER (PARTITION BY ip ORDER BY second) AS gap FROM attributed
),
numbered AS (
    SELECT *, sum(if(gap > 1800, 1, 0)) OVER (PARTITION BY ip ORDER BY second) AS session_no
    FROM gaps
)
SELECT ip, min(request_time) AS started_at, max(request_time) AS ended_at, count(*) AS request_count
FROM numbered
GROUP BY ip, session_no
