WITH
-- include sources/access_log_views.sql
,
gaps AS (
    SELECT *, second - lag(second) OVER (PARTITION BY ip, user_agent ORDER BY second) AS gap
    FROM (SELECT DISTINCT * FROM attributed)
),
numbered AS (
    SELECT *, sum(if(gap > 1800, 1, 0)) OVER (PARTITION BY ip, user_agent ORDER BY second)
        AS visit
    FROM gaps
)
SELECT
    ip,
    user_agent,
    min(request_time) AS started_at,
    max(request_time) AS ended_at,
    count(*) AS request_count,
    first(uri ORDER BY second, request_id) AS entry_uri,
    last(uri ORDER BY second, request_id) AS exit_uri
FROM numbered
GROUP BY ip, user_agent, visit
