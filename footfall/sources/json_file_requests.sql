-- requests: the records of each file's first JSON value, and one row for each unreadable file.
-- DuckDB cannot stop after a value, so this finds it only if it fills the file or its first line.
-- include sources/json_file_readings.sql
,
json_records AS (SELECT unnest(coalesce(whole, first_line, [NULL])) AS record FROM readings),
-- include functions/json_fields.sql
