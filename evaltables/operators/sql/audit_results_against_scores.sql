-- Published entries and score statistics matched by window and model.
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
entries AS (SELECT profile, suite_id, timezone('UTC', test_set_from) AS test_set_from, type, name AS model_name, score AS published, true AS listed
            FROM firsts JOIN latest USING (rid)),
d AS (SELECT DISTINCT * FROM judge_scores),
c AS (SELECT * FROM d WHERE score BETWEEN 1 AND 5),
w AS (SELECT 'current' AS profile, 60 AS wm, * FROM c UNION ALL SELECT 'challenge' AS profile, 360 AS wm, * FROM c),
g AS (SELECT profile, wm, suite_id, type, model_name,
             epoch_us(scored_at) - (((epoch_us(scored_at) - 1765756800000000) % (wm::BIGINT * 60000000)) + wm::BIGINT * 60000000) % (wm::BIGINT * 60000000) AS f_us,
             count(*)::HUGEINT AS n, sum(score)::HUGEINT AS s, sum(score::HUGEINT * score) AS ss,
             min(score) AS lo, max(score) AS hi, max(task_duration_sec) AS dur
      FROM w GROUP BY ALL),
x AS (SELECT *, (n * ss - s * s) * 40000 AS num, n * (n - 1) AS den FROM g),
m0 AS (SELECT *, CASE WHEN n > 1 THEN floor(sqrt(num::DOUBLE / den::DOUBLE))::HUGEINT END AS a FROM x),
m1 AS (SELECT *, CASE WHEN a * a * den > num THEN a - 1 ELSE a END AS b FROM m0),
m2 AS (SELECT *, CASE WHEN (b + 1) * (b + 1) * den <= num THEN b + 1 ELSE b END AS m FROM m1),
rollup AS (
  SELECT profile, suite_id, make_timestamp(f_us::BIGINT) AS test_set_from,
         make_timestamp((f_us + wm::BIGINT * 60000000)::BIGINT) AS test_set_to, type, model_name, n::BIGINT AS n,
         ((200 * s + n) // (2 * n))::DOUBLE / 100 AS avg, lo::DOUBLE AS min, hi::DOUBLE AS max,
         CASE WHEN n = 1 THEN 0.0 ELSE ((m + 1) // 2)::DOUBLE / 100 END AS std, dur AS task_duration_sec
  FROM m2)
SELECT profile, suite_id, count(*) FILTER (WHERE listed AND r.n IS NOT NULL)::BIGINT AS matched,
       count(*) FILTER (WHERE listed AND r.n IS NULL)::BIGINT AS unscored, count(*) FILTER (WHERE listed IS NULL)::BIGINT AS unreported,
       avg(abs(published - r.avg)) AS mean_abs_diff
FROM entries FULL JOIN rollup r USING (profile, suite_id, test_set_from, type, model_name)
GROUP BY profile, suite_id
