WITH
wanted AS (SELECT ip FROM access_log),
-- include geo/network_blocks.sql
,
latest AS (
    SELECT * FROM geo_updates
    QUALIFY row_number() OVER (PARTITION BY network ORDER BY effective_at DESC, update_id DESC) = 1
),
releases AS (
    SELECT 'old' AS state, network, country FROM geo_networks
    UNION ALL SELECT 'new', network, country FROM latest WHERE NOT is_removed
    UNION ALL SELECT 'new', network, country FROM geo_networks ANTI JOIN latest USING (network)
),
spaces(ip_version, top, digits) AS (VALUES (4, 4294967295::UHUGEINT, 8), (6, ~0::UHUGEINT, 32)),
cuts AS (
    SELECT ip_version, lo AS low FROM blocks
    UNION
    SELECT ip_version, if(hi < top, hi + 1::UHUGEINT, lo) FROM blocks JOIN spaces USING (ip_version)
),
around AS MATERIALIZED (
    SELECT cuts.*, network, prefix_length, cuts.ip_version - blocks.ip_version AS version_gap
    FROM cuts JOIN blocks ON low BETWEEN lo AND hi
),
stretches AS (
    SELECT
        ip_version,
        low,
        coalesce(max_by([country], prefix_length) FILTER (state = 'old'), ['Unknown'])[1]
            AS old_country,
        coalesce(max_by([country], prefix_length) FILTER (state = 'new'), ['Unknown'])[1]
            AS new_country
    FROM cuts
    LEFT JOIN (FROM around JOIN releases USING (network) WHERE version_gap = 0)
        USING (ip_version, low)
    GROUP BY ip_version, low
),
starts AS (
    SELECT * FROM stretches
    QUALIFY lag([old_country, new_country]) OVER (PARTITION BY ip_version ORDER BY low)
        IS DISTINCT FROM [old_country, new_country]
),
moved AS (
    SELECT
        *,
        coalesce(lead(low) OVER (PARTITION BY ip_version ORDER BY low) - 1::UHUGEINT, top) AS high
    FROM starts JOIN spaces USING (ip_version)
    QUALIFY old_country IS DISTINCT FROM new_country
)
SELECT
    moved.ip_version,
    lower(lpad(hex(low), digits, '0')) AS first_hex,
    lower(lpad(hex(high), digits, '0')) AS last_hex,
    old_country,
    new_country,
    count(*) FILTER (requests.ip_version = moved.ip_version) AS request_count
FROM moved
LEFT JOIN (FROM access_log JOIN address_numbers USING (ip)) AS requests
    ON number BETWEEN low AND high
GROUP BY ALL
