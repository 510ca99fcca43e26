WITH
-- include sources/access_log_views.sql
,
judged AS (
    SELECT peak, is_bot
    FROM (SELECT ip, max(request_count) AS peak FROM rates GROUP BY ip)
    JOIN ip_labels USING (ip)
    WHERE is_bot IS NOT NULL
    QUALIFY row_number() OVER (PARTITION BY ip ORDER BY labeled_at DESC, label_id DESC) = 1
)
SELECT
    threshold,
    count(*) FILTER (peak >= threshold AND is_bot) AS true_positives,
    count(*) FILTER (peak >= threshold AND NOT is_bot) AS false_positives,
    count(*) FILTER (peak < threshold AND is_bot) AS false_negatives,
    count(*) FILTER (peak < threshold AND NOT is_bot) AS true_negatives,
    true_positives / nullif(true_positives + false_positives, 0) AS precision_rate,
    true_positives / nullif(true_positives + false_negatives, 0) AS recall_rate
FROM (SELECT unnest(range(1, 61))::INT AS threshold) LEFT JOIN judged ON true
GROUP BY threshold
