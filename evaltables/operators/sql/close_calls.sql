-- Which level of the rule decided each latest challenge result.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
lr AS (SELECT *, row_number() OVER () AS rid FROM latest WHERE profile = 'challenge' AND len(pl.eval) >= 2),
ranked AS (SELECT rid, u.e, u.i, row_number() OVER (PARTITION BY rid ORDER BY u.e.avg DESC NULLS LAST, u.e.std ASC NULLS LAST, u.e.task_duration_sec ASC NULLS LAST, u.i) AS rk FROM lr, unnest(lr.pl.eval) WITH ORDINALITY AS u(e, i))
SELECT suite_id, timezone('UTC', test_set_from) AS test_set_from, type, f.e.model_name AS winner,
       CASE WHEN f.e.avg IS DISTINCT FROM s.e.avg THEN 'avg'
            WHEN f.e.std IS DISTINCT FROM s.e.std THEN 'std'
            WHEN f.e.task_duration_sec IS DISTINCT FROM s.e.task_duration_sec THEN 'duration'
            ELSE 'position' END AS decided_by
FROM lr JOIN ranked f ON f.rid = lr.rid AND f.rk = 1 JOIN ranked s ON s.rid = lr.rid AND s.rk = 2
