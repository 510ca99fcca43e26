WITH
-- include geo/located_log.sql
SELECT country, hour_of_day, count(request_id) AS request_count
FROM (SELECT country, unnest(range(24))::INT AS hour_of_day FROM geo_countries)
LEFT JOIN (
    SELECT request_id, country, hour(request_time) AS hour_of_day
    FROM located_log
    WHERE network IS NOT NULL
) USING (country, hour_of_day)
GROUP BY ALL
