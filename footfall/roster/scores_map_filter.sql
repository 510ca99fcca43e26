SELECT
    learner_id,
    list_transform(scores, lambda x: x::BIGINT * x) AS squares,
    list_filter(scores, lambda x: x % 2 = 0) AS evens
FROM learners
