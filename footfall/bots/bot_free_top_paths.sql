WITH
-- include sources/access_log_views.sql
SELECT path, count(*) AS request_count, count(DISTINCT ip) AS ip_count
FROM log ANTI JOIN (SELECT ip FROM rates WHERE request_count >= 10) USING (ip)
WHERE path IS NOT NULL
GROUP BY path
ORDER BY request_count DESC, path
LIMIT 100
