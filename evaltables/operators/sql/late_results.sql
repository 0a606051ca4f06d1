-- Distinct staged rows created later than the profile's lag after the window end.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT DISTINCT s.profile, batch_id, suite_id, timezone('UTC', test_set_from) AS test_set_from, type,
       timezone('UTC', test_set_to) AS test_set_to, timezone('UTC', s.created_at) AS created_at,
       (epoch_us(s.created_at) - epoch_us(test_set_to)) / 60e6 - p.lag_minutes AS late_minutes
FROM staged s JOIN eval_profiles p USING (profile)
WHERE (epoch_us(s.created_at) - epoch_us(test_set_to)) / 60e6 - p.lag_minutes > 0
