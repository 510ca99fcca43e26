-- readings: each file's objects when read as a whole, line by line, and from its first line.
json_texts AS (
    SELECT file_id, 0 AS line_no, body AS text FROM log_json_files
    UNION ALL
    SELECT file_id, generate_subscripts(lines, 1), unnest(lines)
    FROM (SELECT file_id, regexp_split_to_array(body, '[\r\n]') AS lines FROM log_json_files)
),
-- include functions/json_objects.sql
,
line_readings AS (
    SELECT
        file_id,
        first(objects ORDER BY line_no) AS first_line,
        if(
            bool_and(objects IS NOT NULL AND regexp_matches(text, '^[ \t]*\{')),
            flatten(list(objects ORDER BY line_no)),
            NULL
        ) AS by_line
    FROM json_objects
    WHERE line_no > 0 AND regexp_matches(text, '[^ \t]')
    GROUP BY file_id
),
readings AS (
    SELECT file_id, text AS body, objects AS whole, first_line, by_line
    FROM json_objects LEFT JOIN line_readings USING (file_id)
    WHERE line_no = 0
)
