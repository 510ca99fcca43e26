WITH
-- include geo/located_log.sql
,
sizes AS (
    SELECT log_date, 'ips' AS report, count(*) AS requests FROM timed GROUP BY log_date, ip
    UNION ALL
    SELECT log_date, 'bots', count(*) FROM timed GROUP BY log_date, ip, minute_start
    HAVING count(*) >= 10
    UNION ALL
    SELECT log_date, 'countries', count(*) FROM located_log GROUP BY log_date, country
),
written AS (
    SELECT * FROM sizes
    QUALIFY row_number() OVER (PARTITION BY log_date, report ORDER BY requests DESC)
        <= if(report = 'ips', 50, 100)
)
SELECT
    log_date,
    report,
    count(requests) AS row_count,
    coalesce(sum(requests), 0)::BIGINT AS request_sum
FROM (SELECT DISTINCT log_date, unnest(['ips', 'bots', 'countries']) AS report FROM timed)
LEFT JOIN written USING (log_date, report)
GROUP BY ALL
