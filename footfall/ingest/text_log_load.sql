WITH
split_lines AS (
    SELECT line_id, unnest(regexp_extract(
        raw_line,
        replace(
            '(?s)^([^ \t]+) [^ \t]+ ([^ \t]+) \[([^\]]*)\] Q (\d{1,3}|-) (\d{1,18}|-)( Q Q)?$',
            'Q',
            '"((?:[^"\\]|\\.)*)"'
        ),
        ['ip', 'remote_user', 'time_text', 'line', 'status', 'bytes_sent', 'tail', 'from', 'agent']
    ))
    FROM log_text_lines
),
matched AS (
    SELECT
        *,
        tail <> '' AS is_combined,
        regexp_replace(line, '\\(["\\])', '\1', 'g') AS request,
        regexp_replace("from", '\\(["\\])', '\1', 'g') AS referer,
        regexp_replace(agent, '\\(["\\])', '\1', 'g') AS user_agent,
        if(regexp_full_match(request, '[^ ]+ [^ ]+ [^ ]+'), string_split(request, ' '), NULL)
            AS pieces
    FROM split_lines
    WHERE ip <> ''
),
time_texts AS (SELECT time_text FROM matched),
-- include functions/readable_times.sql
SELECT
    line_id,
    ip IS NOT NULL AS is_valid,
    ip,
    nullif(remote_user, '-') AS remote_user,
    make_timestamp(second * 1000000) AS request_time,
    pieces[1] AS http_method,
    pieces[2] AS uri,
    nullif(status, '-')::INT AS status,
    nullif(bytes_sent, '-')::BIGINT AS bytes_sent,
    if(is_combined, nullif(referer, '-'), NULL) AS referer,
    if(is_combined, nullif(user_agent, '-'), NULL) AS user_agent
FROM log_text_lines LEFT JOIN matched USING (line_id) LEFT JOIN readable_times USING (time_text)
