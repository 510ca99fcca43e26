-- requests: one row for each record of log_json_lines, and one for each corrupt line.
json_texts AS (SELECT line_id, raw_line AS text FROM log_json_lines),
-- include functions/json_objects.sql
,
json_records AS (
    SELECT line_id, generate_subscripts(found, 1)::INT AS record_no, unnest(found) AS record
    FROM (SELECT line_id, coalesce(objects, [NULL]) AS found FROM json_objects)
),
-- include functions/json_fields.sql
