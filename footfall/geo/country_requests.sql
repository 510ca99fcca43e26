WITH
-- include sources/json_file_requests.sql
,
wanted AS (SELECT ip FROM requests),
-- include geo/located_addresses.sql
SELECT country, count(*) AS count
FROM requests JOIN located ON requests.ip IS NOT DISTINCT FROM located.ip
GROUP BY country
ORDER BY count DESC, country NULLS FIRST
LIMIT 100
