WITH
-- include sources/access_log_views.sql
,
address_texts AS (SELECT ip FROM access_log),
-- include functions/address_numbers.sql
SELECT
    request_id,
    ip,
    request_time,
    log_date,
    CASE WHEN second IS NULL THEN 'bad_time' WHEN number IS NULL THEN 'bad_ip' ELSE 'loaded' END
        AS outcome,
    count(*) AS copies
FROM log LEFT JOIN address_numbers USING (ip)
GROUP BY ALL
