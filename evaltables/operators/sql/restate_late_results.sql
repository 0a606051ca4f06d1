-- Winners of six-hour windows with late scores, from on-time scores and from all.
WITH d AS (SELECT DISTINCT * FROM judge_scores),
c AS (SELECT *, epoch_us(scored_at) - (((epoch_us(scored_at) - 1765756800000000) % 21600000000) + 21600000000) % 21600000000 AS f_us
      FROM d WHERE score BETWEEN 1 AND 5),
l AS (SELECT *, epoch_us(ingested_at) > f_us + 23400000000 AS late FROM c),
w AS (SELECT 'published' AS part, * FROM l WHERE NOT late UNION ALL SELECT 'restated' AS part, * FROM l),
g AS (SELECT part, suite_id, type, model_name, f_us, count(*)::HUGEINT AS n, sum(score)::HUGEINT AS s, sum(score::HUGEINT * score) AS ss,
             max(task_duration_sec) AS dur
      FROM w GROUP BY part, suite_id, type, model_name, f_us),
x AS (SELECT *, (n * ss - s * s) * 40000 AS num, n * (n - 1) AS den FROM g),
m0 AS (SELECT *, CASE WHEN n > 1 THEN floor(sqrt(num::DOUBLE / den::DOUBLE))::HUGEINT END AS a FROM x),
m1 AS (SELECT *, CASE WHEN a * a * den > num THEN a - 1 ELSE a END AS b FROM m0),
m2 AS (SELECT *, CASE WHEN (b + 1) * (b + 1) * den <= num THEN b + 1 ELSE b END AS m FROM m1),
r AS (SELECT *, row_number() OVER (PARTITION BY part, suite_id, type, f_us ORDER BY (200 * s + n) // (2 * n) DESC,
                                   CASE WHEN n = 1 THEN 0 ELSE (m + 1) // 2 END, dur ASC NULLS LAST, model_name) AS rk FROM m2),
t AS (SELECT suite_id, type, f_us, count(*) FILTER (WHERE NOT late) AS on_time, count(*) FILTER (WHERE late) AS late
      FROM l GROUP BY suite_id, type, f_us)
SELECT t.suite_id, make_timestamp(t.f_us::BIGINT) AS test_set_from, t.type, t.on_time::BIGINT AS on_time_scores, t.late::BIGINT AS late_scores,
       p.model_name AS published_winner, a.model_name AS restated_winner, p.model_name IS DISTINCT FROM a.model_name AS winner_changed
FROM t JOIN r a ON a.part = 'restated' AND a.rk = 1 AND a.suite_id = t.suite_id AND a.type = t.type AND a.f_us = t.f_us
LEFT JOIN r p ON p.part = 'published' AND p.rk = 1 AND p.suite_id = t.suite_id AND p.type = t.type AND p.f_us = t.f_us
WHERE t.late > 0
