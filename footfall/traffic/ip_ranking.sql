SELECT
    ip,
    request_count,
    row_number() OVER in_order AS place,
    (sum(request_count) OVER in_order)::BIGINT AS running_count,
    running_count / sum(request_count) OVER () AS running_share
FROM (SELECT ip, count(*) AS request_count FROM access_log GROUP BY ip)
WINDOW in_order AS (ORDER BY request_count DESC, ip NULLS FIRST)
