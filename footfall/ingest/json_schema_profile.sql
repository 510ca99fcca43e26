WITH
-- include sources/json_line_requests.sql
SELECT
    field.key AS field_name,
    CASE field.type
        WHEN 'VARCHAR' THEN 'string'
        WHEN 'BIGINT' THEN 'integer'
        WHEN 'UBIGINT' THEN 'integer'
        WHEN 'DOUBLE' THEN 'float'
        ELSE lower(field.type)
    END AS json_type,
    count(*) AS record_count,
    count(*) / (SELECT count(record) FROM json_records) AS record_share
FROM json_records, json_each(record) AS field
GROUP BY 1, 2
