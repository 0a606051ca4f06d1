-- Mean first-entry score in the 24 hours before and after each change of the model in use.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
c AS (SELECT suite_id, type, test_set_from, epoch_us(test_set_from) AS t, pl.win_model AS win_model, pl.eval[1].avg AS score
      FROM latest WHERE profile = 'current' AND len(pl.eval) > 0 AND pl.win_model IS NOT NULL),
m AS (SELECT *, lag(win_model) OVER (PARTITION BY suite_id, type ORDER BY t) AS previous_model,
             count(score) OVER (PARTITION BY suite_id, type ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS before_n,
             avg(score) OVER (PARTITION BY suite_id, type ORDER BY t RANGE BETWEEN 86400000000 PRECEDING AND 1 PRECEDING) AS before_avg,
             count(score) OVER (PARTITION BY suite_id, type ORDER BY t RANGE BETWEEN CURRENT ROW AND 86399999999 FOLLOWING) AS after_n,
             avg(score) OVER (PARTITION BY suite_id, type ORDER BY t RANGE BETWEEN CURRENT ROW AND 86399999999 FOLLOWING) AS after_avg
      FROM c)
SELECT suite_id, type, timezone('UTC', test_set_from) AS switched_at, previous_model, win_model AS new_model,
       before_n::BIGINT AS before_n, before_avg, after_n::BIGINT AS after_n, after_avg, after_avg - before_avg AS delta
FROM m WHERE previous_model IS NOT NULL AND previous_model <> win_model
