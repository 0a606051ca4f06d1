-- Per pool model: latest challenge results listing it, their suites and types, first and last window.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
listed AS (SELECT DISTINCT suite_id, type, test_set_from, u.e.model_name AS model_name
           FROM latest, unnest(pl.eval) AS u(e) WHERE profile = 'challenge' AND u.e.model_name IS NOT NULL),
m AS (SELECT model_name, count(*) AS results, count(DISTINCT suite_id) AS suites, count(DISTINCT type) AS types,
             min(test_set_from) AS f, max(test_set_from) AS l FROM listed GROUP BY model_name)
SELECT model_name, family, timezone('UTC', added_at) AS added_at, coalesce(results, 0)::BIGINT AS results,
       coalesce(suites, 0)::BIGINT AS suites, coalesce(types, 0)::BIGINT AS types,
       timezone('UTC', f) AS first_window, timezone('UTC', l) AS last_window
FROM model_pool LEFT JOIN m USING (model_name)
