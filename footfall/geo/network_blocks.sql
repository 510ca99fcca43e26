-- blocks: the ends of all networks in geo_networks and geo_updates. Also parses wanted(ip).
network_texts AS (SELECT network FROM geo_networks UNION SELECT network FROM geo_updates),
address_texts AS (
    SELECT ip FROM wanted UNION SELECT split_part(network, '/', 1) FROM network_texts
),
-- include functions/address_numbers.sql
,
blocks AS MATERIALIZED (
    SELECT
        network,
        ip_version,
        split_part(network, '/', 2)::INT AS prefix_length,
        number AS lo,
        number + (~0::UHUGEINT >> (prefix_length + if(ip_version = 4, 96, 0))::UHUGEINT) AS hi,
        ip_hex AS first_hex,
        lower(lpad(hex(hi), length(ip_hex)::INT, '0')) AS last_hex
    FROM network_texts JOIN written_numbers ON ip = split_part(network, '/', 1)
)
