WITH
address_texts AS (SELECT ip FROM access_log),
-- include functions/address_numbers.sql
,
spellings AS (
    SELECT ip_hex, ip, count(*) AS requests
    FROM access_log JOIN address_numbers USING (ip)
    GROUP BY ALL
)
SELECT
    ip_hex,
    first(ip ORDER BY requests DESC, ip) AS usual_ip,
    count(*) AS spelling_count,
    sum(requests)::BIGINT AS request_count,
    request_count - max(requests) AS other_count
FROM spellings
GROUP BY ip_hex
HAVING spelling_count > 1
