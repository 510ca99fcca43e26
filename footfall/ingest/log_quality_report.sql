WITH
-- include sources/access_log_views.sql
,
address_texts AS (SELECT ip FROM access_log),
-- include functions/address_numbers.sql
SELECT
    web_host,
    count(*) AS row_count,
    count(*) - count(DISTINCT request_id) AS repeat_count,
    count(*) - count(ip) AS null_ip_count,
    count(ip) - count(number) AS bad_ip_count,
    count(*) - count(time_text) AS null_time_count,
    count(time_text) - count(second) AS bad_time_count,
    count(*) - count(*) FILTER (status BETWEEN 100 AND 599) AS bad_status_count
FROM log LEFT JOIN address_numbers USING (ip)
GROUP BY web_host
