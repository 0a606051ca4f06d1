-- Challenge results that are missing or unreadable, built from raw scores.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
latest AS (SELECT *, row_number() OVER () AS rid, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl
           FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged)
           WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
expected AS (SELECT p.profile, s.suite_id, make_timestamptz(epoch_us(s.active_from) + k * p.window_minutes::BIGINT * 60000000) AS test_set_from,
                    unnest(p.task_types) AS type
             FROM eval_suites s, eval_profiles p, range(0, (CASE WHEN epoch_us(active_to) > epoch_us(active_from) THEN (epoch_us(active_to) - epoch_us(active_from) + p.window_minutes::BIGINT * 60000000 - 1) // (p.window_minutes::BIGINT * 60000000) ELSE 0 END)::BIGINT) r(k)),
gaps AS (SELECT suite_id, timezone('UTC', test_set_from) AS test_set_from, type FROM expected WHERE profile = 'challenge'
         AND NOT EXISTS (SELECT 1 FROM latest l WHERE l.profile = 'challenge' AND l.suite_id = expected.suite_id
                         AND l.test_set_from = expected.test_set_from AND l.type = expected.type)),
d AS (SELECT DISTINCT * FROM judge_scores),
c AS (SELECT * FROM d WHERE score BETWEEN 1 AND 5),
w AS (SELECT 'current' AS profile, 60 AS wm, * FROM c UNION ALL SELECT 'challenge' AS profile, 360 AS wm, * FROM c),
g AS (SELECT profile, wm, suite_id, type, model_name,
             epoch_us(scored_at) - (((epoch_us(scored_at) - 1765756800000000) % (wm::BIGINT * 60000000)) + wm::BIGINT * 60000000) % (wm::BIGINT * 60000000) AS f_us,
             count(*)::HUGEINT AS n, sum(score)::HUGEINT AS s, sum(score::HUGEINT * score) AS ss,
             min(score) AS lo, max(score) AS hi, max(task_duration_sec) AS dur
      FROM w GROUP BY ALL),
x AS (SELECT *, (n * ss - s * s) * 40000 AS num, n * (n - 1) AS den FROM g),
m0 AS (SELECT *, CASE WHEN n > 1 THEN floor(sqrt(num::DOUBLE / den::DOUBLE))::HUGEINT END AS a FROM x),
m1 AS (SELECT *, CASE WHEN a * a * den > num THEN a - 1 ELSE a END AS b FROM m0),
m2 AS (SELECT *, CASE WHEN (b + 1) * (b + 1) * den <= num THEN b + 1 ELSE b END AS m FROM m1),
rollup AS (
  SELECT profile, suite_id, make_timestamp(f_us::BIGINT) AS test_set_from,
         make_timestamp((f_us + wm::BIGINT * 60000000)::BIGINT) AS test_set_to, type, model_name, n::BIGINT AS n,
         ((200 * s + n) // (2 * n))::DOUBLE / 100 AS avg, lo::DOUBLE AS min, hi::DOUBLE AS max,
         CASE WHEN n = 1 THEN 0.0 ELSE ((m + 1) // 2)::DOUBLE / 100 END AS std, dur AS task_duration_sec
  FROM m2),
ranked AS (SELECT *, row_number() OVER (PARTITION BY suite_id, test_set_from, type
                                        ORDER BY avg DESC, std ASC, task_duration_sec ASC NULLS LAST, model_name) AS rk
           FROM rollup WHERE profile = 'challenge'),
built AS (SELECT suite_id, test_set_from, type, sum(n)::INTEGER AS test_set_size, max(CASE WHEN rk = 1 THEN model_name END) AS win_model,
                 list({'model_name': model_name, 'avg': avg, 'min': min, 'max': max, 'std': std,
                       'task_duration_sec': task_duration_sec} ORDER BY model_name) AS eval
          FROM ranked GROUP BY suite_id, test_set_from, type)
SELECT suite_id, test_set_from, type, coalesce(test_set_size, 0) AS test_set_size, win_model, coalesce(eval, []) AS eval
FROM gaps LEFT JOIN built USING (suite_id, test_set_from, type)
