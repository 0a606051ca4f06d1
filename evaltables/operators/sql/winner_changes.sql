-- Windows where the stored challenge winner changed from the previous window of the series.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
s AS (SELECT suite_id, type, test_set_from, pl.win_model AS win_model,
             lag(pl.win_model) OVER (PARTITION BY suite_id, type ORDER BY test_set_from) AS previous_winner
      FROM latest WHERE profile = 'challenge' AND pl.win_model IS NOT NULL)
SELECT suite_id, type, timezone('UTC', test_set_from) AS test_set_from, previous_winner, win_model
FROM s WHERE previous_winner IS NOT NULL AND previous_winner <> win_model
