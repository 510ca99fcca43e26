WITH
-- include geo/located_log.sql
SELECT request_id, ip, network, country FROM located_log
