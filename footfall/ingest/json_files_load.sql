WITH
-- include sources/json_file_readings.sql
,
json_records AS (
    SELECT file_id, generate_subscripts(found, 1)::INT AS record_no, unnest(found) AS record
    FROM (SELECT file_id, coalesce(whole, by_line) AS found FROM readings)
),
-- include functions/json_fields.sql
,
time_texts AS (SELECT time_text FROM requests),
-- include functions/readable_times.sql
SELECT
    file_id,
    record_no,
    ip,
    make_timestamp(second * 1000000) AS request_time,
    http_method,
    uri,
    status,
    user_agent
FROM requests LEFT JOIN readable_times USING (time_text)
