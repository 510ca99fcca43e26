WITH
wanted AS (SELECT NULL::VARCHAR AS ip),
-- include geo/network_blocks.sql
SELECT
    network,
    country,
    ip_version,
    prefix_length,
    first_hex,
    last_hex,
    if(ip_version = 4, lo, NULL)::BIGINT AS lo,
    if(ip_version = 4, hi, NULL)::BIGINT AS hi
FROM geo_networks JOIN blocks USING (network)
