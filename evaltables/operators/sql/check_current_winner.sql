-- Current rows whose win_model is not exactly the single entry's name.
WITH p AS (SELECT *, (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) AS ok, CASE WHEN (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) THEN from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') END AS pl FROM current_eval_batches)
SELECT batch_id, suite_id, type, timezone('UTC', test_set_from) AS test_set_from,
       pl.win_model AS win_model, pl.eval[1].model_name AS first_model
FROM p
WHERE NOT coalesce(ok AND pl.win_model IS NOT NULL AND pl.eval[1].model_name IS NOT NULL
                   AND pl.win_model = pl.eval[1].model_name, false)
