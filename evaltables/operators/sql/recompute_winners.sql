-- Rule winner of every parsed, non-empty payload and whether the stored one agrees.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
lr AS (SELECT *, row_number() OVER () AS rid, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM staged WHERE (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
ranked AS (SELECT rid, u.e, u.i, row_number() OVER (PARTITION BY rid ORDER BY u.e.avg DESC NULLS LAST, u.e.std ASC NULLS LAST, u.e.task_duration_sec ASC NULLS LAST, u.i) AS rk FROM lr, unnest(lr.pl.eval) WITH ORDINALITY AS u(e, i))
SELECT profile, batch_id, suite_id, timezone('UTC', test_set_from) AS test_set_from, type, lr.pl.win_model AS win_model,
       r.e.model_name AS rule_winner, coalesce(lr.pl.win_model = r.e.model_name, false) AS agrees
FROM lr JOIN ranked r ON r.rid = lr.rid AND r.rk = 1
