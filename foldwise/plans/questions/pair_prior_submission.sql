-- Every test pair with the training share of duplicates.
SELECT DISTINCT test_id, (SELECT avg(is_duplicate) FROM question_pairs WHERE is_duplicate IN (0, 1)) AS is_duplicate
FROM question_tests
