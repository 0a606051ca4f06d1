-- One line per profile: size, coverage, entry counts and violation totals of the staged rows.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
p AS (SELECT s.*, row_number() OVER () AS rid, (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) AS ok, CASE WHEN (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) THEN from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') END AS pl,
             q.task_types, q.eval_model AS want_model, q.size_min, q.size_max, q.window_minutes, q.lag_minutes,
             q.models_per_row, q.duration_min, q.duration_max, q.score_min, q.score_max,
             (SELECT list(model_name) FROM model_pool) AS pool
      FROM staged s JOIN eval_profiles q USING (profile)),
e AS (SELECT rid, u.e, u.i FROM p, unnest(p.pl.eval) WITH ORDINALITY AS u(e, i)),
w AS (SELECT rid, e.model_name AS rule_winner FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY e.avg DESC NULLS LAST,
        e.std ASC NULLS LAST, e.task_duration_sec ASC NULLS LAST, i) AS rk FROM e) WHERE rk = 1),
f AS (
  SELECT p.profile, suite_id, test_set_from, type, ok, CASE WHEN ok THEN len(pl.eval) END AS n_entries,
    NOT coalesce(test_set_from < test_set_to AND test_set_to < created_at
        AND epoch_us(test_set_to) - epoch_us(test_set_from) = window_minutes::BIGINT * 60000000
        AND epoch_us(created_at) - epoch_us(test_set_to) = lag_minutes::BIGINT * 60000000, false) AS time_bad,
    CASE WHEN p.profile = 'current'
         THEN NOT coalesce(ok AND pl.win_model IS NOT NULL AND pl.eval[1].model_name IS NOT NULL AND pl.win_model = pl.eval[1].model_name, false)
         ELSE NOT coalesce(ok AND pl.win_model IS NOT NULL AND list_contains([x.model_name FOR x IN pl.eval], pl.win_model)
                           AND pl.win_model = w.rule_winner, false) END AS winner_bad,
    coalesce(ok AND len(list_filter(pl.eval, lambda x: NOT coalesce(x.min IS NOT NULL AND x.avg IS NOT NULL AND x.max IS NOT NULL
        AND x.std IS NOT NULL AND score_min <= x.min AND x.min <= x.avg AND x.avg <= x.max AND x.max <= score_max AND x.std >= 0, false))) > 0, false) AS bounds_bad,
    (NOT ok OR NOT list_contains(task_types, type) OR eval_model IS NULL OR eval_model <> want_model
     OR test_set_size IS NULL OR test_set_size < size_min OR test_set_size > size_max
     OR (ok AND (coalesce(len(pl.eval) <> models_per_row, true)
                 OR len(list_distinct([x.model_name FOR x IN pl.eval])) + (CASE WHEN list_contains([x.model_name IS NULL FOR x IN pl.eval], true) THEN 1 ELSE 0 END) <> len(pl.eval)
                 OR len(list_filter(pl.eval, lambda x: x.model_name IS NULL OR NOT list_contains(pool, x.model_name))) > 0
                 OR len(list_filter(pl.eval, lambda x: x.task_duration_sec IS NULL OR x.task_duration_sec < duration_min OR x.task_duration_sec > duration_max)) > 0
                 OR pl.win_model IS NULL))) AS domain_bad
  FROM p LEFT JOIN w USING (rid))
SELECT profile, count(*)::BIGINT AS rows, count(DISTINCT suite_id)::BIGINT AS suites,
       count(DISTINCT (suite_id, test_set_from))::BIGINT AS windows, count(DISTINCT type)::BIGINT AS types,
       min(n_entries)::INTEGER AS min_entries, max(n_entries)::INTEGER AS max_entries,
       count(*) FILTER (WHERE NOT ok)::BIGINT AS bad_json, count(*) FILTER (WHERE time_bad)::BIGINT AS time_violations,
       count(*) FILTER (WHERE winner_bad)::BIGINT AS winner_violations, count(*) FILTER (WHERE bounds_bad)::BIGINT AS bound_violations,
       count(*) FILTER (WHERE domain_bad)::BIGINT AS domain_violations
FROM f GROUP BY profile
