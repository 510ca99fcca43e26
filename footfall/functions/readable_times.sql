-- From time_texts(time_text): readable_times(time_text, offset_minutes, second).
time_parts AS (
    SELECT DISTINCT
        time_text,
        try_strptime(time_text[1:20], '%d/%b/%Y:%H:%M:%S') AS clock,
        if(time_text[22] = '-', -1, 1)
            * (try_cast(time_text[23:24] AS INT) * 60 + try_cast(time_text[25:26] AS INT))
            AS offset_minutes
    FROM time_texts
    WHERE regexp_full_match(time_text, '\d\d/[A-Za-z]{3}/\d{4}:\d\d:\d\d:\d\d [+-]\d\d[0-5]\d')
        AND time_text[8:11] <> '0000'
),
readable_times AS (
    SELECT time_text, offset_minutes, epoch(clock)::BIGINT - offset_minutes * 60 AS second
    FROM time_parts
    WHERE clock IS NOT NULL AND abs(offset_minutes) <= 18 * 60
)
