SELECT
    learner_id,
    score,
    CASE WHEN score >= 90 THEN 'A' WHEN score >= 80 THEN 'B' WHEN score < 80 THEN 'C' END AS grade,
    CASE WHEN score >= 80 THEN 'Good' WHEN score < 80 THEN 'Needs Improvement' END AS verdict
FROM learners
