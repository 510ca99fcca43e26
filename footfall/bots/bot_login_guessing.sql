WITH
-- include sources/access_log_views.sql
,
address_texts AS (SELECT ip FROM access_log),
-- include functions/address_numbers.sql
,
attempts AS (
    SELECT DISTINCT request_id, remote_user, log_date, second, status, ip_hex
    FROM timed JOIN address_numbers USING (ip)
    WHERE path = '/login' AND lower(http_method) = 'post' AND remote_user NOT IN ('', '-')
),
marked AS (
    SELECT
        *,
        bool_or(status IN (401, 403)) OVER (
            PARTITION BY remote_user, log_date, ip_hex
            ORDER BY second RANGE BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING
        ) AS was_refused
    FROM attempts
)
SELECT
    remote_user,
    log_date,
    count(*) AS attempt_count,
    count(*) FILTER (status IN (401, 403)) AS refused_count,
    count(DISTINCT ip_hex) FILTER (status IN (401, 403)) AS refused_ips,
    count(DISTINCT ip_hex) FILTER (was_refused AND status BETWEEN 200 AND 399) AS admitted_ips
FROM marked
GROUP BY ALL
HAVING refused_ips >= 3
