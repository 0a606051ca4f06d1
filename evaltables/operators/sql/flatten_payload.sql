-- One row per payload entry; bad or empty payloads give one row of nulls.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
p AS (SELECT *, CASE WHEN (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) THEN from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') END AS pl FROM staged)
SELECT profile, batch_id, suite_id, timezone('UTC', test_set_from) AS test_set_from, type, pl.win_model AS win_model,
       (i - 1)::INTEGER AS pos, e.model_name, e.avg, e.min, e.max, e.std, e.task_duration_sec
FROM p, unnest(pl.eval) WITH ORDINALITY AS u(e, i)
UNION ALL
SELECT profile, batch_id, suite_id, timezone('UTC', test_set_from), type, pl.win_model, NULL, NULL, NULL, NULL, NULL, NULL, NULL
FROM p WHERE coalesce(len(pl.eval), 0) = 0
