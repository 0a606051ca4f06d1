-- One row per staged row and broken domain rule.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
p AS (SELECT s.*, (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) AS ok, CASE WHEN (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) THEN from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') END AS pl, q.task_types, q.eval_model AS want_model,
             q.size_min, q.size_max, q.models_per_row, q.duration_min, q.duration_max
             , (SELECT list(model_name) FROM model_pool) AS pool_names
      FROM staged s JOIN eval_profiles q USING (profile)),
r AS (
  SELECT *, 'json' AS rule FROM p WHERE NOT ok
  UNION ALL SELECT *, 'type' FROM p WHERE NOT list_contains(task_types, type)
  UNION ALL SELECT *, 'eval_model' FROM p WHERE eval_model IS NULL OR eval_model <> want_model
  UNION ALL SELECT *, 'size' FROM p WHERE test_set_size IS NULL OR test_set_size < size_min OR test_set_size > size_max
  UNION ALL SELECT *, 'entries' FROM p WHERE ok AND coalesce(len(pl.eval) <> models_per_row, true)
  UNION ALL SELECT *, 'distinct' FROM p WHERE ok AND len(list_distinct([x.model_name FOR x IN pl.eval])) + (CASE WHEN list_contains([x.model_name IS NULL FOR x IN pl.eval], true) THEN 1 ELSE 0 END) <> len(pl.eval)
  UNION ALL SELECT *, 'pool' FROM p WHERE ok AND len(list_filter(pl.eval, lambda x: x.model_name IS NULL OR NOT list_contains(pool_names, x.model_name))) > 0
  UNION ALL SELECT *, 'duration' FROM p WHERE ok AND len(list_filter(pl.eval, lambda x: x.task_duration_sec IS NULL OR x.task_duration_sec < duration_min OR x.task_duration_sec > duration_max)) > 0
  UNION ALL SELECT *, 'win_null' FROM p WHERE ok AND pl.win_model IS NULL
)
SELECT profile, batch_id, suite_id, type, timezone('UTC', test_set_from) AS test_set_from, rule FROM r
