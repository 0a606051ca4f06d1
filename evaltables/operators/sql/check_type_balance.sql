-- Per suite and type value, rows differing from one per expected window.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
expected AS (SELECT p.profile, s.suite_id, unnest(p.task_types) AS type, (CASE WHEN epoch_us(active_to) > epoch_us(active_from) THEN (epoch_us(active_to) - epoch_us(active_from) + p.window_minutes::BIGINT * 60000000 - 1) // (p.window_minutes::BIGINT * 60000000) ELSE 0 END) AS expected
             FROM eval_suites s, eval_profiles p),
actual AS (SELECT profile, suite_id, type, count(*) AS actual FROM staged
           WHERE suite_id IN (SELECT suite_id FROM eval_suites) GROUP BY ALL)
SELECT profile, suite_id, type, coalesce(expected, 0)::BIGINT AS expected, coalesce(actual, 0)::BIGINT AS actual
FROM expected FULL JOIN actual USING (profile, suite_id, type)
WHERE coalesce(expected, 0) <> coalesce(actual, 0)
