WITH
-- include sources/access_log_views.sql
SELECT
    user_agent,
    count(*) AS request_count,
    count(DISTINCT ip) AS ip_count,
    regexp_matches(
        lower(regexp_replace(coalesce(user_agent, ''), '[^[:ascii:]]', ' ', 'g')),
        'bot|crawler|spider'
    ) AS is_declared_bot,
    count(*) FILTER (rates.request_count >= 10) AS flagged_count
FROM log LEFT JOIN rates USING (ip, minute_start)
GROUP BY user_agent
