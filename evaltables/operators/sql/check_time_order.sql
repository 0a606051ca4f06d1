-- Staged rows breaking time order, exact width or exact creation lag.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT s.profile, batch_id, suite_id, type, timezone('UTC', test_set_from) AS test_set_from,
       timezone('UTC', test_set_to) AS test_set_to, timezone('UTC', s.created_at) AS created_at
FROM staged s JOIN eval_profiles p USING (profile)
WHERE NOT coalesce(test_set_from < test_set_to AND test_set_to < s.created_at
      AND epoch_us(test_set_to) - epoch_us(test_set_from) = p.window_minutes::BIGINT * 60000000
      AND epoch_us(s.created_at) - epoch_us(test_set_to) = p.lag_minutes::BIGINT * 60000000, false)
