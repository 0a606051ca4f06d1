-- Violations of seven rules per profile and suite, over every staged row.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
expected AS (SELECT p.profile, s.suite_id, make_timestamptz(epoch_us(s.active_from) + k * p.window_minutes::BIGINT * 60000000) AS test_set_from,
                    unnest(p.task_types) AS type
             FROM eval_suites s, eval_profiles p, range(0, (CASE WHEN epoch_us(active_to) > epoch_us(active_from) THEN (epoch_us(active_to) - epoch_us(active_from) + p.window_minutes::BIGINT * 60000000 - 1) // (p.window_minutes::BIGINT * 60000000) ELSE 0 END)::BIGINT) r(k)),
latest AS (SELECT *, row_number() OVER () AS rid, (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) AS ok, CASE WHEN (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]')) THEN from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') END AS pl FROM staged),
e AS (SELECT rid, u.e, row_number() OVER (PARTITION BY rid ORDER BY u.e.avg DESC NULLS LAST, u.e.std ASC NULLS LAST,
             u.e.task_duration_sec ASC NULLS LAST, u.i) AS rk
      FROM latest, unnest(latest.pl.eval) WITH ORDINALITY AS u(e, i)),
per_row AS (SELECT rid, max(CASE WHEN rk = 1 THEN e.model_name END) AS first_name,
                   bool_or(NOT coalesce(1 <= e.min AND e.min < e.avg AND e.avg < e.max AND e.max <= 5, false)) AS scores_bad
            FROM e GROUP BY rid),
f AS (SELECT profile, suite_id, test_set_from, type,
             NOT (test_set_from < test_set_to AND test_set_to < created_at) AS times_bad, NOT ok AS payload_bad,
             ok AND NOT coalesce(pl.win_model = first_name, false) AS winner_bad, ok AND coalesce(scores_bad, false) AS scores_bad
      FROM latest LEFT JOIN per_row USING (rid)),
pairs AS (SELECT profile, suite_id, test_set_from, type, count(*) AS n, count(*) FILTER (WHERE times_bad) AS times,
                 count(*) FILTER (WHERE payload_bad) AS payload, count(*) FILTER (WHERE winner_bad) AS winner,
                 count(*) FILTER (WHERE scores_bad) AS scores
          FROM f GROUP BY profile, suite_id, test_set_from, type),
both_sides AS (SELECT profile, suite_id, x.due, coalesce(n, 0) AS n, times, payload, winner, scores
         FROM (SELECT *, true AS due FROM expected) x FULL JOIN pairs USING (profile, suite_id, test_set_from, type)
         UNION ALL SELECT profile, suite_id, NULL, 0, 0, 0, 0, 0 FROM eval_suites, eval_profiles),
t AS (SELECT profile, suite_id, count(*) FILTER (WHERE due AND n = 0) AS missing,
             sum(CASE WHEN due IS NULL THEN n ELSE 0 END) AS unexpected, sum(CASE WHEN n > 1 THEN n - 1 ELSE 0 END) AS repeated,
             sum(times) AS times, sum(payload) AS payload, sum(winner) AS winner, sum(scores) AS scores
      FROM both_sides GROUP BY profile, suite_id)
SELECT profile, suite_id, 'missing' AS "check", missing::BIGINT AS violations FROM t
UNION ALL SELECT profile, suite_id, 'unexpected', unexpected::BIGINT FROM t
UNION ALL SELECT profile, suite_id, 'repeated', repeated::BIGINT FROM t
UNION ALL SELECT profile, suite_id, 'times', coalesce(times, 0)::BIGINT FROM t
UNION ALL SELECT profile, suite_id, 'payload', coalesce(payload, 0)::BIGINT FROM t
UNION ALL SELECT profile, suite_id, 'winner', coalesce(winner, 0)::BIGINT FROM t
UNION ALL SELECT profile, suite_id, 'scores', coalesce(scores, 0)::BIGINT FROM t
