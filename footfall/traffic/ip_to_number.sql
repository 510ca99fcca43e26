WITH
address_texts AS (SELECT ip FROM access_log),
-- include functions/address_numbers.sql
SELECT
    ip,
    ip_version,
    if(ip_version = 4, number, NULL)::BIGINT AS ip_number,
    ip_hex,
    count(*) AS request_count
FROM access_log LEFT JOIN address_numbers USING (ip)
GROUP BY ALL
