-- Pairwise record between models ranked in the same latest challenge result.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
lr AS (SELECT *, row_number() OVER () AS rid FROM latest WHERE profile = 'challenge'),
ranked AS (SELECT rid, u.e, u.i, row_number() OVER (PARTITION BY rid ORDER BY u.e.avg DESC NULLS LAST, u.e.std ASC NULLS LAST, u.e.task_duration_sec ASC NULLS LAST, u.i) AS rk FROM lr, unnest(lr.pl.eval) WITH ORDINALITY AS u(e, i)),
firsts AS (SELECT rid, e.model_name AS name, rk FROM (
             SELECT *, row_number() OVER (PARTITION BY rid, e.model_name ORDER BY i) AS occ FROM ranked
             WHERE e.model_name IS NOT NULL) WHERE occ = 1)
SELECT a.name AS model_a, b.name AS model_b, count(*)::BIGINT AS together,
       count(*) FILTER (WHERE a.rk < b.rk)::BIGINT AS a_ahead
FROM firsts a JOIN firsts b ON a.rid = b.rid AND a.name <> b.name
GROUP BY ALL
