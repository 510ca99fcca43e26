SELECT
    learner_id,
    coalesce(full_name, 'Unknown') AS display_name,
    coalesce(nickname, '익명') AS display_nickname,
    'Hello, ' || display_name || '!' AS greeting,
    'name : ' || display_name || ' age : ' || coalesce(age::VARCHAR, 'null') AS label
FROM learners
