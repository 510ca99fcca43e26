SELECT
    class_id,
    count(score) AS score_count,
    sum(score)::BIGINT AS score_sum,
    if(count(*) FILTER (score = 0) > 0, 0, product(score)) AS score_product
FROM learners
GROUP BY class_id
