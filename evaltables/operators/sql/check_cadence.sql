-- Expected window starts that are missing and present starts that are not expected.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
expected AS (SELECT p.profile, s.suite_id,
                    make_timestamptz(epoch_us(s.active_from) + k * p.window_minutes::BIGINT * 60000000) AS test_set_from
             FROM eval_suites s, eval_profiles p, range(0, (CASE WHEN epoch_us(active_to) > epoch_us(active_from) THEN (epoch_us(active_to) - epoch_us(active_from) + p.window_minutes::BIGINT * 60000000 - 1) // (p.window_minutes::BIGINT * 60000000) ELSE 0 END)::BIGINT) r(k)),
present AS (SELECT DISTINCT profile, suite_id, test_set_from FROM staged
            WHERE suite_id IN (SELECT suite_id FROM eval_suites))
SELECT profile, suite_id, timezone('UTC', test_set_from) AS test_set_from,
       CASE WHEN p.suite_id IS NULL THEN 'missing' ELSE 'unexpected' END AS problem
FROM (SELECT *, 1 AS e FROM expected) e FULL JOIN (SELECT *, 1 AS q FROM present) p USING (profile, suite_id, test_set_from)
WHERE e.e IS NULL OR p.q IS NULL
