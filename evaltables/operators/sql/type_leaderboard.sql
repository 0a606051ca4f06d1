-- Models ranked per type by mean avg over latest challenge results.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
st AS (SELECT type, u.e.model_name AS model_name, count(*)::BIGINT AS entries, avg(u.e.avg) AS mean_avg,
              avg(u.e.std) AS mean_std, avg(u.e.task_duration_sec) AS mean_duration
       FROM latest, unnest(pl.eval) AS u(e) WHERE profile = 'challenge' AND u.e.model_name IS NOT NULL GROUP BY ALL)
SELECT *, row_number() OVER (PARTITION BY type ORDER BY mean_avg DESC NULLS LAST, mean_std ASC NULLS LAST, model_name)::INTEGER AS rank
FROM st
