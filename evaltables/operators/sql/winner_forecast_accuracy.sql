-- Daily hits of the most frequent earlier winner and of the previous winner.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
latest AS (SELECT *, row_number() OVER () AS rid, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl
           FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged)
           WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
r AS (SELECT suite_id, type, test_set_from, pl.win_model AS win_model FROM latest WHERE profile = 'challenge' AND pl.win_model IS NOT NULL),
o AS (SELECT *, row_number() OVER (PARTITION BY suite_id, type ORDER BY test_set_from) - 1 AS earlier,
             lag(win_model) OVER (PARTITION BY suite_id, type ORDER BY test_set_from) AS previous FROM r),
tested AS (SELECT * FROM o WHERE earlier >= 4 AND epoch_us(test_set_from) >= 1767830400000000),
votes AS (SELECT t.suite_id, t.type, t.test_set_from, r.win_model, count(*) AS wins, max(r.test_set_from) AS latest_win
          FROM tested t JOIN r ON r.suite_id = t.suite_id AND r.type = t.type AND r.test_set_from < t.test_set_from
          GROUP BY t.suite_id, t.type, t.test_set_from, r.win_model),
forecast AS (SELECT * FROM (SELECT *, row_number() OVER (PARTITION BY suite_id, type, test_set_from ORDER BY wins DESC, latest_win DESC) AS k FROM votes) WHERE k = 1),
h AS (SELECT t.suite_id, t.type, timezone('UTC', t.test_set_from)::DATE AS eval_date, t.previous = t.win_model AS base, f.win_model = t.win_model AS hit
      FROM tested t JOIN forecast f ON f.suite_id = t.suite_id AND f.type = t.type AND f.test_set_from = t.test_set_from)
SELECT suite_id, type, eval_date, count(*)::BIGINT AS tests, count(*) FILTER (WHERE base)::BIGINT AS baseline_hits,
       count(*) FILTER (WHERE hit)::BIGINT AS forecast_hits, count(*) FILTER (WHERE base) / count(*)::DOUBLE AS baseline_accuracy,
       count(*) FILTER (WHERE hit) / count(*)::DOUBLE AS forecast_accuracy
FROM h GROUP BY suite_id, type, eval_date
