WITH
-- include sources/json_line_requests.sql
SELECT
    line_id, record_no, ip, time_text, http_method, uri, status, user_agent, bytes_sent, is_corrupt
FROM requests
