WITH
searches AS (
    SELECT list_filter(string_split(uri[9:], '&'), lambda x: starts_with(x, 'q='))[1][3:] AS text
    FROM access_log
    WHERE starts_with(uri, '/search?')
),
decoded AS (
    SELECT array_to_string(list_transform(
        regexp_extract_all(text, '(?s)%[0-9A-Fa-f]{2}|.'),
        lambda x: if(length(x) = 3, chr(try_cast('0x' || x[2:] AS INT)), x)
    ), '') AS text
    FROM searches
)
SELECT word, count(*) AS count
FROM (SELECT lower(unnest(regexp_extract_all(text, '[A-Za-z0-9_]+'))) AS word FROM decoded)
GROUP BY word
ORDER BY count DESC, word
LIMIT 50
