WITH
-- include sources/access_log_views.sql
,
days AS (
    SELECT minute_start::DATE AS log_date, list_sort(list(request_count)) AS ascending
    FROM rates
    GROUP BY ALL
)
SELECT
    log_date,
    per_mille,
    ascending[(len(ascending) * per_mille + 999) // 1000] AS rate,
    len(ascending) AS rate_count
FROM (SELECT *, unnest([500, 900, 990, 999]) AS per_mille FROM days)
