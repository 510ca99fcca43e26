WITH
-- include geo/located_log.sql
,
placed AS (
    SELECT ip, bytes_sent, country, coalesce(continent, 'Unknown') AS continent
    FROM located_log LEFT JOIN geo_countries USING (country)
)
SELECT
    CASE grouping(continent, country) WHEN 0 THEN 'country' WHEN 1 THEN 'continent' ELSE 'total' END
        AS scope,
    continent,
    country,
    count(*) AS request_count,
    count(DISTINCT ip) AS ip_count,
    coalesce(sum(bytes_sent), 0)::BIGINT AS total_bytes
FROM placed
GROUP BY ROLLUP (continent, country)
