WITH
numbered AS (
    SELECT ip, bytes_sent, row_number() OVER (PARTITION BY ip ORDER BY request_id) AS place
    FROM (SELECT DISTINCT request_id, ip, bytes_sent FROM access_log WHERE bytes_sent IS NOT NULL)
)
SELECT
    ip,
    count(*) AS value_count,
    sum(if(place = 1, bytes_sent, -bytes_sent))::BIGINT AS fold_left,
    sum(if(place % 2 = 1, bytes_sent, -bytes_sent))::BIGINT AS fold_right
FROM numbered
GROUP BY ip
