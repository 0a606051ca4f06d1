-- Payload entries outside score bounds or with a negative std.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
p AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM staged WHERE (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
e AS (SELECT profile, batch_id, suite_id, type, test_set_from, u.e, u.i FROM p, unnest(pl.eval) WITH ORDINALITY AS u(e, i))
SELECT e.profile, batch_id, suite_id, type, timezone('UTC', test_set_from) AS test_set_from, (i - 1)::INTEGER AS pos,
       e.e.model_name AS model_name, e.e.min AS min, e.e.avg AS avg, e.e.max AS max, e.e.std AS std
FROM e JOIN eval_profiles q ON q.profile = e.profile
WHERE NOT coalesce(e.e.min IS NOT NULL AND e.e.avg IS NOT NULL AND e.e.max IS NOT NULL AND e.e.std IS NOT NULL
                   AND q.score_min <= e.e.min AND e.e.min <= e.e.avg AND e.e.avg <= e.e.max
                   AND e.e.max <= q.score_max AND e.e.std >= 0, false)
