-- From json_texts(text, ...): json_objects, which adds the text's objects; null if unreadable.
json_values AS (
    SELECT *, if(json_valid(text), text, 'null')::JSON AS value FROM json_texts
),
json_objects AS (
    SELECT
        * EXCLUDE (value),
        CASE
            WHEN regexp_full_match(text, '[ \t\r\n]*') THEN []
            WHEN json_type(value) = 'OBJECT' THEN [value]
            WHEN json_type(value) = 'ARRAY' AND list_has_all(['OBJECT'], json_type(value, '$[*]'))
                THEN json_extract(value, '$[*]')
        END AS objects
    FROM json_values
)
