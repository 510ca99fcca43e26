WITH
-- include sources/access_log_views.sql
,
active AS (
    SELECT DISTINCT ip, log_date, min(log_date) OVER (PARTITION BY ip) AS since FROM attributed
),
lost AS (SELECT ip, log_date + 1 AS log_date FROM active EXCEPT SELECT ip, log_date FROM active)
SELECT
    log_date,
    count(*) AS active_count,
    count(*) FILTER (since = log_date) AS new_count,
    count(*) FILTER (since < log_date) AS returning_count,
    (SELECT count(*) FROM lost WHERE lost.log_date = active.log_date) AS lost_count
FROM active
GROUP BY log_date
