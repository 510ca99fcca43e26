WITH
latest AS (
    SELECT * FROM geo_updates
    QUALIFY row_number() OVER (PARTITION BY network ORDER BY effective_at DESC, update_id DESC) = 1
)
SELECT network, country, update_id FROM latest WHERE NOT is_removed
UNION ALL
SELECT network, country, NULL FROM geo_networks ANTI JOIN latest USING (network)
