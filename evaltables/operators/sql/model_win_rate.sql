-- Appearances, wins and win rate per model over latest challenge results.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
names AS (SELECT DISTINCT suite_id, test_set_from, type, pl.win_model AS win_model, u.e.model_name AS model_name
          FROM latest, unnest(pl.eval) AS u(e) WHERE profile = 'challenge' AND u.e.model_name IS NOT NULL)
SELECT model_name, count(*)::BIGINT AS appearances, count(*) FILTER (WHERE win_model = model_name)::BIGINT AS wins,
       (count(*) FILTER (WHERE win_model = model_name))::DOUBLE / count(*) AS win_rate
FROM names GROUP BY model_name
