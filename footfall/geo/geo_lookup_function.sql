WITH
-- include sources/text_line_requests.sql
,
wanted AS (SELECT ip FROM text_requests),
-- include geo/located_addresses.sql
SELECT line_id, ip, country FROM text_requests JOIN located USING (ip)
