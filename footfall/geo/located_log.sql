-- located_log: every row of the log with its network and country.
-- include sources/access_log_views.sql
,
wanted AS (SELECT ip FROM access_log),
-- include geo/located_addresses.sql
,
located_log AS (
    SELECT log.*, network, country FROM log JOIN located ON log.ip IS NOT DISTINCT FROM located.ip
)
