-- log: access_log with its times. timed: rows with a readable time. attributed: those with an ip.
-- rates: their number by ip and minute.
time_texts AS (SELECT time_text FROM access_log),
-- include functions/readable_times.sql
,
log AS (
    SELECT
        *,
        make_timestamp(second * 1000000) AS request_time,
        date_trunc('minute', request_time) AS minute_start,
        date_trunc('hour', request_time) AS hour_start,
        request_time::DATE AS log_date,
        string_split(uri, '?')[1] AS path
    FROM access_log LEFT JOIN readable_times USING (time_text)
),
timed AS (SELECT * FROM log WHERE second IS NOT NULL),
attributed AS (SELECT * FROM timed WHERE ip IS NOT NULL),
rates AS (SELECT ip, minute_start, count(*) AS request_count FROM attributed GROUP BY ALL)
