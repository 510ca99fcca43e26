SELECT
    request_id,
    (row_number() OVER (ORDER BY bytes_sent DESC, request_id))::INT AS place,
    ip,
    uri,
    status,
    bytes_sent
FROM (SELECT DISTINCT * FROM access_log WHERE bytes_sent IS NOT NULL)
QUALIFY place <= 100
