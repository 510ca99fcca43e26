SELECT
    learner_id,
    score::BIGINT + attempts AS added,
    score::BIGINT - attempts AS subtracted,
    score::BIGINT * attempts AS multiplied,
    score::BIGINT // nullif(attempts, 0) AS quotient,
    score - quotient * attempts AS remainder,
    coalesce(attempts = 0, false) AS is_zero_divisor
FROM learners
