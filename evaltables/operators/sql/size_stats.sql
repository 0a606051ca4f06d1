-- Mean, min and max test-set size per profile and stored type.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, type, avg(test_set_size)::DOUBLE AS avg_test_set_size,
       min(test_set_size) AS min_test_set_size, max(test_set_size) AS max_test_set_size
FROM staged GROUP BY ALL
