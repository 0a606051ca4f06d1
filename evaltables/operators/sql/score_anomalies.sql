-- Current results more than three baseline deviations from the model's previous seven days.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
c AS (SELECT suite_id, type, test_set_from, epoch_us(test_set_from) AS t, pl.win_model AS win_model, pl.eval[1].avg AS score
      FROM latest WHERE profile = 'current' AND len(pl.eval) > 0 AND pl.eval[1].avg IS NOT NULL AND pl.win_model IS NOT NULL),
b AS (SELECT *, count(score) OVER w AS baseline_n, avg(score) OVER w AS baseline_mean, stddev_samp(score) OVER w AS sd
      FROM c WINDOW w AS (PARTITION BY suite_id, type, win_model ORDER BY t RANGE BETWEEN 604800000000 PRECEDING AND 1 PRECEDING))
SELECT suite_id, type, timezone('UTC', test_set_from) AS test_set_from, win_model, score, baseline_n::BIGINT AS baseline_n,
       baseline_mean, (score - baseline_mean) / sd AS z
FROM b WHERE baseline_n >= 24 AND sd > 0 AND abs((score - baseline_mean) / sd) > 3
