SELECT learner_id, (generate_subscripts(scores, 1) - 1)::INT AS element_no, unnest(scores) AS mark
FROM learners
