-- Loaded content: one row per distinct delivered batch row.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT DISTINCT profile, batch_id, suite_id, type, timezone('UTC', test_set_from) AS test_set_from,
       timezone('UTC', test_set_to) AS test_set_to, test_set_size, timezone('UTC', created_at) AS created_at,
       eval_model, (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) AS payload_ok
FROM staged
