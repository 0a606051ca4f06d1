-- Challenge rows whose win_model is not listed or differs from the rule's pick.
WITH p AS (SELECT *, row_number() OVER () AS rid, (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) AS ok, CASE WHEN (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) THEN from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') END AS pl
           FROM challenge_eval_batches),
e AS (SELECT rid, u.e, u.i FROM p, unnest(pl.eval) WITH ORDINALITY AS u(e, i)),
r AS (SELECT rid, e.model_name AS rule_winner FROM (
        SELECT *, row_number() OVER (PARTITION BY rid ORDER BY e.avg DESC NULLS LAST, e.std ASC NULLS LAST,
                                     e.task_duration_sec ASC NULLS LAST, i) AS rk FROM e) WHERE rk = 1)
SELECT batch_id, suite_id, type, timezone('UTC', test_set_from) AS test_set_from, pl.win_model AS win_model, r.rule_winner
FROM p LEFT JOIN r USING (rid)
WHERE NOT coalesce(ok AND pl.win_model IS NOT NULL AND list_contains([x.model_name FOR x IN pl.eval], pl.win_model)
                   AND pl.win_model = r.rule_winner, false)
