SELECT
    learner_id,
    if(len(scores) > 0, [10] || scores[2:], scores) AS replaced,
    if(scores IS NOT NULL, list_append(scores, 100), NULL) AS appended,
    [score, attempts] AS score_pair
FROM learners
