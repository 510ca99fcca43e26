WITH
pairs AS (
    SELECT learner_id, generate_subscripts(capitals, 1) AS place, unnest(capitals) AS pair
    FROM learners
)
SELECT
    learner_id,
    pair.country AS country,
    last(pair.city ORDER BY place) AS city,
    (count(*) OVER (PARTITION BY learner_id))::INT AS entry_count
FROM pairs
WHERE pair.country IS NOT NULL
GROUP BY learner_id, pair.country
