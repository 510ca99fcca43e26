WITH
-- include sources/json_file_readings.sql
SELECT
    file_id,
    CASE
        WHEN regexp_full_match(body, '[ \t\r\n]*') THEN 'blank'
        WHEN whole IS NULL THEN if(by_line IS NULL, 'broken', 'json_lines')
        WHEN regexp_full_match(body, '\s*\[[^\r\n]*\s*') THEN 'array_one_line'
        WHEN regexp_matches(body, '^\s*\[') THEN 'array_multi_line'
        ELSE 'object'
    END AS layout,
    len(coalesce(whole, by_line, [])) AS record_count,
    if(layout = 'json_lines', record_count - 1, 0) AS missed_count,
    nullif(min(file_id) OVER (PARTITION BY body), file_id) AS copy_of
FROM readings
