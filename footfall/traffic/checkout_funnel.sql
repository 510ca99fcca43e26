WITH
-- include sources/access_log_views.sql
,
gaps AS (
    SELECT *, second - lag(second) OVER (PARTITION BY ip, user_agent ORDER BY second) AS gap
    FROM (SELECT DISTINCT * FROM attributed)
),
numbered AS (
    SELECT
        *,
        sum(if(gap > 1800, 1, 0)) OVER (PARTITION BY ip, user_agent ORDER BY second) AS visit,
        list_position(['/cart', '/checkout', '/checkout/done'], path)
            * (status BETWEEN 200 AND 399)::INT AS step
    FROM gaps
),
visits AS (
    SELECT
        regexp_extract(first(referer ORDER BY second, request_id), '^https?://([^/:?#]*)', 1)
            AS host,
        string_agg(step::VARCHAR, '' ORDER BY second, request_id) AS steps
    FROM numbered
    GROUP BY ip, user_agent, visit
)
SELECT
    if(
        host <> '',
        translate(host, 'ABCDEFGHIJKLMNOPQRSTUVWXYZ', 'abcdefghijklmnopqrstuvwxyz'),
        '(direct)'
    ) AS source,
    count(*) AS visit_count,
    count(*) FILTER (steps LIKE '%1%') AS cart_count,
    count(*) FILTER (steps LIKE '%1%2%') AS checkout_count,
    count(*) FILTER (steps LIKE '%1%2%3%') AS order_count,
    order_count / visit_count AS conversion_rate
FROM visits
GROUP BY source
