WITH
classes (status_name, status_class) AS (
    VALUES ('informational', 1), ('success', 2), ('redirect', 3), ('client_error', 4),
        ('server_error', 5), ('Unknown', NULL)
)
SELECT status_name, status_class, count(request_id) AS request_count
FROM classes
LEFT JOIN access_log
    ON status_class IS NOT DISTINCT FROM if(status BETWEEN 100 AND 599, status // 100, NULL)
GROUP BY ALL
