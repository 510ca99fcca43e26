WITH
present AS (
    SELECT learner_id, nullif(list_filter(scores, lambda x: x IS NOT NULL), [])::HUGEINT[] AS marks
    FROM learners
)
SELECT
    learner_id,
    coalesce(len(marks), 0)::INT AS mark_count,
    list_sum(marks)::BIGINT AS mark_sum,
    if(
        list_contains(marks, 0),
        0,
        try_cast(list_reduce(marks, lambda a, b: if(abs(a) < 1e20, a, NULL) * b) AS BIGINT)
    ) AS mark_product,
    list_reduce(marks, lambda a, b: a - b)::BIGINT AS fold_left,
    list_reduce(list_reverse(marks), lambda a, b: b - a)::BIGINT AS fold_right
FROM present
