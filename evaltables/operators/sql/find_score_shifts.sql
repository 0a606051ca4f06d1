-- The split of each series of scores that explains most of their variance.
WITH latest AS (SELECT suite_id, type, test_set_from, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}').eval[1] AS e
                FROM (SELECT *, row_number() OVER (PARTITION BY suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM current_eval_batches)
                WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
s AS (SELECT suite_id, type, e.model_name AS model_name, test_set_from, e.avg AS x FROM latest WHERE e.model_name IS NOT NULL AND e.avg IS NOT NULL),
n AS (SELECT *, row_number() OVER (PARTITION BY suite_id, type, model_name ORDER BY test_set_from) AS i FROM s),
t AS (SELECT suite_id, type, model_name, count(*) AS rows, var_pop(x) * count(*) AS total FROM s GROUP BY ALL HAVING min(x) < max(x)),
c AS (SELECT a.suite_id, a.type, a.model_name, a.test_set_from, a.i - 1 AS before_rows, t.rows - a.i + 1 AS after_rows, t.total,
             avg(b.x) FILTER (WHERE b.i < a.i) AS before_avg, avg(b.x) FILTER (WHERE b.i >= a.i) AS after_avg,
             var_pop(b.x) FILTER (WHERE b.i < a.i) AS before_var, var_pop(b.x) FILTER (WHERE b.i >= a.i) AS after_var
      FROM n a JOIN t USING (suite_id, type, model_name)
      JOIN n b ON b.suite_id = a.suite_id AND b.type = a.type AND b.model_name = a.model_name
      WHERE a.i - 1 >= 24 AND t.rows - a.i + 1 >= 24
      GROUP BY a.suite_id, a.type, a.model_name, a.test_set_from, a.i, t.rows, t.total),
e AS (SELECT *, 1 - (before_var * before_rows + after_var * after_rows) / total AS explained FROM c),
m AS (SELECT *, max(explained) OVER (PARTITION BY suite_id, type, model_name) AS best FROM e),
k AS (SELECT *, row_number() OVER (PARTITION BY suite_id, type, model_name ORDER BY test_set_from) AS place FROM m WHERE explained >= best - 1e-9)
SELECT suite_id, type, model_name, timezone('UTC', test_set_from) AS shifted_at, before_rows::BIGINT AS before_rows,
       after_rows::BIGINT AS after_rows, before_avg, after_avg, explained
FROM k WHERE place = 1
