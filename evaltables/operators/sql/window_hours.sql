-- Window length in whole hours, truncated toward zero, for every row.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, batch_id, suite_id, type, timezone('UTC', test_set_from) AS test_set_from,
       timezone('UTC', test_set_to) AS test_set_to, timezone('UTC', created_at) AS created_at,
       trunc((epoch_us(test_set_to) - epoch_us(test_set_from)) / 3600e6)::BIGINT AS hour_diff
FROM staged
