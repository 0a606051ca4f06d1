-- Models in use per suite with first and last window, windows and rows.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')))
SELECT suite_id, pl.win_model AS model_name, timezone('UTC', min(test_set_from)) AS first_seen,
       timezone('UTC', max(test_set_from)) AS last_seen, count(DISTINCT test_set_from)::BIGINT AS windows,
       count(*)::BIGINT AS result_rows
FROM latest WHERE profile = 'current' AND pl.win_model IS NOT NULL GROUP BY ALL
