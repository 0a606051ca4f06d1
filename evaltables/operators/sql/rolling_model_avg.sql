-- Trailing 24-hour mean of the in-use model's score per suite and type.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
c AS (SELECT suite_id, type, test_set_from, epoch_us(test_set_from) AS t, pl.eval[1].avg AS score
      FROM latest WHERE profile = 'current' AND len(pl.eval) > 0)
SELECT suite_id, type, timezone('UTC', test_set_from) AS test_set_from,
       count(*) OVER w AS window_rows, avg(score) OVER w AS rolling_avg
FROM c WINDOW w AS (PARTITION BY suite_id, type ORDER BY t RANGE BETWEEN 86399999999 PRECEDING AND CURRENT ROW)
