-- What an archive of all pages must give back, worked out from the pages themselves.
WITH payloads AS (
    SELECT page_id,
           strlen(coalesce(html, '')) AS payload_bytes,
           unhex(sha1(coalesce(html, '')))::BIT::VARCHAR AS bits,
           max(page_id) OVER (PARTITION BY coalesce(html, '')) AS response
    FROM pages)
SELECT page_id,
       payload_bytes,
       array_to_string(
           [substr('ABCDEFGHIJKLMNOPQRSTUVWXYZ234567', ('0b' || substr(bits, place, 5))::INT + 1, 1)
            FOR place IN range(1, 160, 5)], '') AS payload_digest,
       CASE WHEN page_id = response THEN 'response' ELSE 'revisit' END AS record_type,
       nullif(response, page_id) AS refers_to
FROM payloads
