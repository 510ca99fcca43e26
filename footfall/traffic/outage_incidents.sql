WITH
-- include sources/access_log_views.sql
,
requests AS (
    SELECT DISTINCT
        request_id, ip, web_host, floor(second / 300)::BIGINT AS slot,
        status BETWEEN 500 AND 599 AS has_failed
    FROM timed
),
down AS (
    SELECT slot, web_host, slot - dense_rank() OVER (ORDER BY slot) AS incident
    FROM requests
    GROUP BY slot, web_host
    HAVING count_if(has_failed) >= 5 AND 5 * count_if(has_failed) >= count(*)
),
incidents AS (
    SELECT min(slot) AS low, max(slot) AS high, list(DISTINCT web_host ORDER BY web_host) AS hosts
    FROM down
    GROUP BY incident
)
SELECT
    make_timestamp(low * 300000000) AS started_at,
    make_timestamp((high + 1) * 300000000) AS ended_at,
    hosts AS down_hosts,
    count(*) AS request_count,
    count(*) FILTER (has_failed) AS failed_count,
    count(DISTINCT ip) FILTER (has_failed) AS ip_count
FROM incidents JOIN requests ON slot BETWEEN low AND high
GROUP BY ALL
