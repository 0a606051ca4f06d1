-- Every delivered version of each result with the period in which it was valid.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
v AS (SELECT profile, suite_id, test_set_from, type, batch_id, any_value(created_at) AS valid_from, any_value(eval_json) AS eval_json
      FROM staged GROUP BY profile, suite_id, test_set_from, type, batch_id),
p AS (SELECT *, CASE WHEN (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) THEN from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') END.win_model AS win_model FROM v),
n AS (SELECT *, row_number() OVER w AS version, lead(valid_from) OVER w AS valid_to, lag(win_model) OVER w AS previous
      FROM p WINDOW w AS (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id))
SELECT profile, suite_id, timezone('UTC', test_set_from) AS test_set_from, type, version::INTEGER AS version, batch_id,
       timezone('UTC', valid_from) AS valid_from, timezone('UTC', valid_to) AS valid_to, win_model,
       version > 1 AND win_model IS DISTINCT FROM previous AS winner_changed
FROM n
