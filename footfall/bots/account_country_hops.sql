WITH
-- include geo/located_log.sql
,
served AS (
    SELECT remote_user, hour_start, second, country, ip_hex
    FROM located_log JOIN address_numbers USING (ip)
    WHERE remote_user NOT IN ('', '-')
        AND status BETWEEN 200 AND 399
        AND network IS NOT NULL
        AND country IS NOT NULL
),
hops AS (
    SELECT now.remote_user, now.hour_start, unnest([now.country, earlier.country]) AS country
    FROM served AS now JOIN served AS earlier USING (remote_user)
    WHERE now.second - earlier.second BETWEEN 0 AND 3600 AND now.country <> earlier.country
),
hours AS (
    SELECT remote_user, hour_start, list(DISTINCT country ORDER BY country) AS countries
    FROM hops
    GROUP BY ALL
)
SELECT
    remote_user,
    hour_start,
    countries,
    count(DISTINCT ip_hex) AS ip_count,
    count(*) AS request_count
FROM hours JOIN served USING (remote_user, hour_start)
GROUP BY ALL
