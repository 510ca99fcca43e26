-- From wanted(ip): holders, all blocks around each ip, and located(ip, network, country).
-- include geo/network_blocks.sql
,
enclosing AS MATERIALIZED (
    SELECT ip, network, prefix_length, a.ip_version - b.ip_version AS version_gap
    FROM (SELECT * FROM address_numbers SEMI JOIN wanted USING (ip)) AS a
    JOIN blocks AS b ON number BETWEEN lo AND hi
),
holders AS (SELECT * FROM enclosing WHERE version_gap = 0),
located AS (
    SELECT ip, network, if(network IS NULL, 'Unknown', country) AS country
    FROM (SELECT DISTINCT ip FROM wanted)
    LEFT JOIN (SELECT * FROM holders JOIN geo_networks USING (network)) USING (ip)
)
