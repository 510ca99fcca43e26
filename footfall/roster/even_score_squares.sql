SELECT learner_id, score, score::BIGINT * score AS square FROM learners WHERE score % 2 = 0
