-- From json_records(record, ...): requests, which adds the record's typed fields.
requests AS (
    SELECT
        *,
        record IS NULL AS is_corrupt,
        if(json_type(record, '$.ip') = 'VARCHAR', record ->> '$.ip', NULL) AS ip,
        if(json_type(record, '$.timestamp') = 'VARCHAR', record ->> '$.timestamp', NULL) AS time_text,
        if(json_type(record, '$.method') = 'VARCHAR', record ->> '$.method', NULL) AS http_method,
        if(json_type(record, '$.uri') = 'VARCHAR', record ->> '$.uri', NULL) AS uri,
        if(json_type(record, '$.userAgent') = 'VARCHAR', record ->> '$.userAgent', NULL)
            AS user_agent,
        try_cast(if(json_type(record, '$.status') LIKE '%BIGINT', record ->> '$.status', NULL)
            AS INT) AS status,
        try_cast(if(json_type(record, '$.bytes') LIKE '%BIGINT', record ->> '$.bytes', NULL)
            AS BIGINT) AS bytes_sent
    FROM json_records
)
