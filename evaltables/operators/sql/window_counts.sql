-- Rows per profile, suite and window start.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, suite_id, timezone('UTC', test_set_from) AS test_set_from, count(*)::BIGINT AS cnt
FROM staged GROUP BY ALL
