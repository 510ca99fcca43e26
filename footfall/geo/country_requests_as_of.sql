WITH
-- include geo/located_log.sql
,
changes AS (
    SELECT network, country, is_removed, epoch_us(effective_at) AS micros, update_id
    FROM geo_updates
    UNION ALL
    SELECT network, country, false, NULL, NULL FROM geo_networks
),
standing AS (
    SELECT ip, second, prefix_length, country, is_removed
    FROM (SELECT DISTINCT ip, second FROM timed)
    JOIN holders USING (ip)
    JOIN changes USING (network)
    WHERE coalesce(micros <= second * 1000000, true)
    QUALIFY row_number() OVER (
        PARTITION BY ip, second, network ORDER BY micros DESC NULLS LAST, update_id DESC
    ) = 1
),
innermost AS (
    SELECT ip, second, true AS is_listed, first(country ORDER BY prefix_length DESC) AS name
    FROM standing
    WHERE NOT is_removed
    GROUP BY ALL
),
compared AS (
    SELECT if(is_listed, name, 'Unknown') AS country, located_log.country AS original
    FROM located_log LEFT JOIN innermost USING (ip, second)
    WHERE second IS NOT NULL
)
SELECT
    country,
    count(*) AS request_count,
    count(*) FILTER (country IS DISTINCT FROM original) AS changed_count
FROM compared
GROUP BY country
