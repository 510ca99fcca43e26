WITH
wanted AS (SELECT NULL::VARCHAR AS ip),
-- include geo/network_blocks.sql
,
marked AS (
    SELECT
        *,
        lo - lag(hi) OVER in_order = 1::UHUGEINT
            AND country IS NOT DISTINCT FROM lag(country) OVER in_order AS goes_on
    FROM geo_networks JOIN blocks USING (network)
    WINDOW in_order AS (PARTITION BY ip_version ORDER BY lo)
),
runs AS (
    SELECT *, count(*) FILTER (goes_on IS NOT true) OVER (PARTITION BY ip_version ORDER BY lo)
        AS run
    FROM marked
)
SELECT
    ip_version,
    min(first_hex) AS first_hex,
    max(last_hex) AS last_hex,
    country,
    count(*) AS network_count
FROM runs
GROUP BY ip_version, country, run
