-- From address_texts(ip): address_numbers(ip, ip_version, ip_hex, number) of the valid ones, and
-- written_numbers, the same with IPv4-mapped addresses left as IPv6.
address_tails AS (
    SELECT DISTINCT ip, regexp_extract(ip, '(?:^|:)(\d{1,3}(?:\.\d{1,3}){3})$', 1) AS quad
    FROM address_texts
),
address_groups AS (
    SELECT
        ip,
        if(quad = '', ip, ip[:-length(quad) - 1]
            || printf('%x:%x', octets[1] * 256 + octets[2], octets[3] * 256 + octets[4])) AS text
    FROM (
        SELECT *, list_transform(string_split(quad, '.'), lambda x: try_cast(x AS INT)) AS octets
        FROM address_tails
    )
    WHERE quad = '' OR list_max(octets) <= 255
),
address_halves AS (
    SELECT
        ip,
        list_transform(string_split(text, '::'), lambda x: if(x = '', [], string_split(x, ':')))
            AS halves,
        if(contains(ip, ':'), 8, 2) - len(flatten(halves)) AS missing
    FROM address_groups
),
address_digits AS (
    SELECT ip, halves[1] || list_transform(range(missing), lambda x: '0') || coalesce(halves[2], [])
        AS pieces
    FROM address_halves
    WHERE (len(halves) = 1 AND missing = 0) OR (len(halves) = 2 AND missing > 0)
),
written_numbers AS (
    SELECT
        ip,
        if(len(pieces) = 2, 4, 6) AS ip_version,
        lower(array_to_string(list_transform(pieces, lambda x: lpad(x, 4, '0')), '')) AS ip_hex,
        list_reduce(
            list_transform(pieces, lambda x: try_cast('0x' || x AS USMALLINT)::UHUGEINT),
            lambda high, low: high * 65536::UHUGEINT + low
        ) AS number
    FROM address_digits
    WHERE list_bool_and(list_transform(pieces, lambda x: regexp_full_match(x, '[0-9A-Fa-f]{1,4}')))
),
address_numbers AS (
    SELECT ip, ip_version, ip_hex, number
    FROM written_numbers
    WHERE NOT starts_with(ip_hex, '00000000000000000000ffff')
    UNION ALL
    SELECT ip, 4, ip_hex[25:], number % 4294967296::UHUGEINT
    FROM written_numbers
    WHERE starts_with(ip_hex, '00000000000000000000ffff')
)
