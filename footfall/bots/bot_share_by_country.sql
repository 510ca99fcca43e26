WITH
-- include geo/located_log.sql
,
bots AS (SELECT DISTINCT ip AS bot FROM rates WHERE request_count >= 10)
SELECT
    country,
    count(*) AS request_count,
    count(bot) AS bot_request_count,
    count(DISTINCT bot) AS bot_count,
    count(bot) / count(*) AS bot_share
FROM located_log LEFT JOIN bots ON ip = bot
GROUP BY country
