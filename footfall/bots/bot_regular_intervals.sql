WITH
-- include sources/access_log_views.sql
,
gaps AS (
    SELECT ip, second - lag(second) OVER (PARTITION BY ip ORDER BY second) AS gap
    FROM (SELECT DISTINCT ip, second FROM attributed)
    QUALIFY gap IS NOT NULL
),
usual AS (
    SELECT ip, first(gap ORDER BY times DESC, gap) AS usual_gap
    FROM (SELECT ip, gap, count(*) AS times FROM gaps GROUP BY ALL)
    GROUP BY ip
)
SELECT
    ip,
    count(*) AS gap_count,
    usual_gap,
    count(*) FILTER (abs(gap - usual_gap) <= 1) AS regular_count
FROM gaps JOIN usual USING (ip)
GROUP BY ALL
HAVING gap_count >= 20 AND usual_gap >= 10 AND regular_count >= 0.8 * gap_count
