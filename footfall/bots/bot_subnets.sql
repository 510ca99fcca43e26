WITH
-- include sources/access_log_views.sql
,
address_texts AS (SELECT ip FROM access_log),
-- include functions/address_numbers.sql
,
-- include functions/address_subnets.sql
,
per_address AS (
    SELECT subnet, ip_hex, minute_start, count(*) AS requests
    FROM timed JOIN address_subnets USING (ip)
    GROUP BY ALL
)
SELECT
    subnet,
    minute_start,
    sum(requests)::BIGINT AS request_count,
    count(*) AS address_count,
    max(requests) AS peak_count
FROM per_address
GROUP BY ALL
HAVING request_count >= 10 AND peak_count < 10
