-- Distinct window starts per profile and suite.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, suite_id, count(DISTINCT test_set_from)::BIGINT AS unique_times FROM staged GROUP BY ALL
