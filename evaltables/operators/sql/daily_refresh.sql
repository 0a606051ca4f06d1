-- Per profile: staged rows, batches, merged keys, bad payloads and failing merged rows.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), merged AS (SELECT * EXCLUDE (vr) FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr,
                    count(DISTINCT batch_id) OVER (PARTITION BY profile, suite_id, test_set_from, type) AS versions FROM staged) WHERE vr = 1),
q AS (
  SELECT s.*, (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) AS ok, CASE WHEN (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) THEN from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') END AS pl, p.task_types, p.eval_model AS want_model, p.size_min, p.size_max,
         p.window_minutes, p.lag_minutes, p.models_per_row, p.duration_min, p.duration_max, p.score_min, p.score_max,
         (SELECT list(model_name) FROM model_pool) AS pool
  FROM merged s JOIN eval_profiles p USING (profile)),
qi AS (SELECT *, row_number() OVER () AS rid FROM q),
e AS (SELECT rid, u.e, u.i FROM qi, unnest(qi.pl.eval) WITH ORDINALITY AS u(e, i)),
w AS (SELECT rid, e.model_name AS rule_winner FROM (SELECT *, row_number() OVER (PARTITION BY rid ORDER BY e.avg DESC NULLS LAST,
        e.std ASC NULLS LAST, e.task_duration_sec ASC NULLS LAST, i) AS rk FROM e) WHERE rk = 1),
r AS (SELECT qi.*, CASE WHEN NOT ok THEN ['json'] ELSE list_filter([
        CASE WHEN NOT list_contains(task_types, type) THEN 'type' END,
        CASE WHEN eval_model IS NULL OR eval_model <> want_model THEN 'eval_model' END,
        CASE WHEN test_set_size IS NULL OR test_set_size < size_min OR test_set_size > size_max THEN 'size' END,
        CASE WHEN NOT coalesce(epoch_us(test_set_to) - epoch_us(test_set_from) = window_minutes::BIGINT * 60000000
                               AND epoch_us(created_at) - epoch_us(test_set_to) = lag_minutes::BIGINT * 60000000, false) THEN 'times' END,
        CASE WHEN coalesce(len(pl.eval) <> models_per_row, true)
                  OR len(list_distinct([x.model_name FOR x IN pl.eval])) + (CASE WHEN list_contains([x.model_name IS NULL FOR x IN pl.eval], true) THEN 1 ELSE 0 END) <> len(pl.eval) THEN 'entries' END,
        CASE WHEN len(list_filter(pl.eval, lambda x: x.model_name IS NULL OR NOT list_contains(pool, x.model_name))) > 0 THEN 'model' END,
        CASE WHEN len(list_filter(pl.eval, lambda x: NOT coalesce(x.min IS NOT NULL AND x.avg IS NOT NULL AND x.max IS NOT NULL AND x.std IS NOT NULL
                  AND score_min <= x.min AND x.min <= x.avg AND x.avg <= x.max AND x.max <= score_max, false))) > 0 THEN 'scores' END,
        CASE WHEN len(list_filter(pl.eval, lambda x: x.task_duration_sec IS NULL OR x.task_duration_sec < duration_min OR x.task_duration_sec > duration_max)) > 0 THEN 'duration' END,
        CASE WHEN pl.win_model IS DISTINCT FROM w.rule_winner THEN 'winner' END], lambda x: x IS NOT NULL) END AS reasons
      FROM qi LEFT JOIN w USING (rid)),
m AS (SELECT profile, count(*) AS keys, count(*) FILTER (WHERE NOT ok) AS bad_json, count(*) FILTER (WHERE len(reasons) > 0) AS failing
      FROM r GROUP BY profile),
st AS (SELECT profile, count(*) AS rows_staged, count(DISTINCT batch_id) AS batches FROM staged GROUP BY profile)
SELECT p.profile, coalesce(rows_staged, 0)::BIGINT AS rows_staged, coalesce(batches, 0)::BIGINT AS batches,
       coalesce(keys, 0)::BIGINT AS keys, coalesce(bad_json, 0)::BIGINT AS bad_json, coalesce(failing, 0)::BIGINT AS failing
FROM (VALUES ('current'), ('challenge')) p(profile) LEFT JOIN st USING (profile) LEFT JOIN m USING (profile)
