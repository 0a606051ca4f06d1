-- First twenty rows per profile by window start, type, suite and batch.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, rank::INTEGER AS rank, timezone('UTC', test_set_from) AS test_set_from, type, suite_id, batch_id
FROM (SELECT *, row_number() OVER (PARTITION BY profile ORDER BY test_set_from, type, suite_id, batch_id) AS rank
      FROM staged)
WHERE rank <= 20
