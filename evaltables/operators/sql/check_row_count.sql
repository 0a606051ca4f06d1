-- Suites whose staged row count differs from windows times task types.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
expected AS (SELECT p.profile, s.suite_id, (CASE WHEN epoch_us(active_to) > epoch_us(active_from) THEN (epoch_us(active_to) - epoch_us(active_from) + p.window_minutes::BIGINT * 60000000 - 1) // (p.window_minutes::BIGINT * 60000000) ELSE 0 END) * len(p.task_types) AS expected
             FROM eval_suites s, eval_profiles p),
actual AS (SELECT profile, suite_id, count(*) AS actual FROM staged GROUP BY ALL)
SELECT profile, suite_id, coalesce(expected, 0)::BIGINT AS expected, coalesce(actual, 0)::BIGINT AS actual
FROM expected FULL JOIN actual USING (profile, suite_id)
WHERE coalesce(expected, 0) <> coalesce(actual, 0)
