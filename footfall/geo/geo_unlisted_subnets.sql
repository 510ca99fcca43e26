WITH
-- include geo/located_log.sql
,
-- include functions/address_subnets.sql
SELECT subnet, count(*) AS request_count, count(DISTINCT ip_hex) AS address_count
FROM located_log JOIN address_subnets USING (ip)
WHERE network IS NULL
GROUP BY ALL
