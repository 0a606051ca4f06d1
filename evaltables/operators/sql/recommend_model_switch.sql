-- The best other model of each suite and task type against the one in use.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
latest AS (SELECT *, row_number() OVER () AS rid, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl
           FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged)
           WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
e AS (SELECT rid, u.e, u.i, row_number() OVER (PARTITION BY rid ORDER BY u.e.avg DESC NULLS LAST, u.e.std ASC NULLS LAST,
             u.e.task_duration_sec ASC NULLS LAST, u.i) AS rk
      FROM latest, unnest(latest.pl.eval) WITH ORDINALITY AS u(e, i)),
firsts AS (SELECT rid, e.model_name AS name, e.avg AS score, rk FROM (
             SELECT *, row_number() OVER (PARTITION BY rid, e.model_name ORDER BY i) AS occ FROM e WHERE e.model_name IS NOT NULL)
           WHERE occ = 1),
used AS (SELECT suite_id, type, arg_max(pl.eval[1].model_name, test_set_from) AS in_use FROM latest
         WHERE profile = 'current' AND pl.eval[1].model_name IN (SELECT model_name FROM model_pool) GROUP BY suite_id, type),
c AS (SELECT u.suite_id, u.type, o.name, count(*) AS windows, count(*) FILTER (WHERE o.rk < m.rk) AS ahead,
             avg(m.score) AS in_use_avg, avg(o.score) AS candidate_avg
      FROM latest l JOIN used u ON l.profile = 'challenge' AND u.suite_id = l.suite_id AND u.type = l.type
      JOIN firsts m ON m.rid = l.rid AND m.name = u.in_use
      JOIN firsts o ON o.rid = l.rid AND o.name <> u.in_use AND o.name IN (SELECT model_name FROM model_pool)
      GROUP BY u.suite_id, u.type, o.name),
best AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY suite_id, type ORDER BY 2 * ahead - windows DESC, windows DESC, name) AS k FROM c) WHERE k = 1)
SELECT suite_id, type, in_use, name AS candidate, coalesce(windows, 0)::BIGINT AS windows, coalesce(ahead, 0)::BIGINT AS ahead,
       in_use_avg, candidate_avg, coalesce(2 * ahead > windows, false) AS advised
FROM used LEFT JOIN best USING (suite_id, type)
