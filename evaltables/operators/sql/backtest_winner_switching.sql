-- How always using the previous window's challenge winner would have scored.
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
c AS (SELECT l.rid, suite_id, type, test_set_from, lag(w.e.model_name) OVER (PARTITION BY suite_id, type ORDER BY test_set_from) AS pick
      FROM latest l LEFT JOIN e w ON w.rid = l.rid AND w.rk = 1 WHERE profile = 'challenge'),
s AS (SELECT c.suite_id, c.type, p.score AS pick_avg, u.score AS in_use_avg
      FROM c JOIN latest l ON l.profile = 'current' AND l.suite_id = c.suite_id AND l.type = c.type AND l.test_set_from = c.test_set_from
      JOIN firsts p ON p.rid = c.rid AND p.name = c.pick
      JOIN firsts u ON u.rid = c.rid AND u.name = l.pl.eval[1].model_name
      WHERE p.score IS NOT NULL AND u.score IS NOT NULL)
SELECT suite_id, type, count(*)::BIGINT AS windows, count(*) FILTER (WHERE pick_avg > in_use_avg)::BIGINT AS better,
       count(*) FILTER (WHERE pick_avg < in_use_avg)::BIGINT AS worse, avg(pick_avg) AS pick_avg, avg(in_use_avg) AS in_use_avg
FROM s GROUP BY suite_id, type
