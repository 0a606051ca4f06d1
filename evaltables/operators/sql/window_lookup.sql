-- Rows whose window starts exactly at 2025-12-15 00:00 UTC.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, suite_id, type, timezone('UTC', test_set_from) AS test_set_from, batch_id, eval_json
FROM staged WHERE test_set_from = TIMESTAMPTZ '2025-12-15 00:00:00+00'
ORDER BY profile, suite_id, type
