WITH
-- include geo/located_log.sql
SELECT
    country,
    (row_number() OVER (PARTITION BY country ORDER BY request_count DESC, ip))::INT AS place,
    ip,
    request_count,
    request_count / sum(request_count) OVER (PARTITION BY country) AS country_share
FROM (SELECT country, ip, count(*) AS request_count FROM located_log GROUP BY ALL)
WHERE ip IS NOT NULL
QUALIFY place <= 10
