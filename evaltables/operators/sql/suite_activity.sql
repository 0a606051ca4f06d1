-- Window span, staged rows and distinct or late judge scores per suite.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
r AS (SELECT suite_id, min(test_set_from) AS f, max(test_set_from) AS l, count(*) FILTER (WHERE profile = 'current') AS cur,
             count(*) FILTER (WHERE profile = 'challenge') AS ch FROM staged GROUP BY suite_id),
d AS (SELECT DISTINCT score_id, suite_id, scored_at, ingested_at FROM judge_scores),
s AS (SELECT suite_id, count(*) AS n, count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(scored_at) > 3600000000) AS late
      FROM d GROUP BY suite_id)
SELECT suite_id, suite_name, timezone('UTC', f) AS first_window, timezone('UTC', l) AS last_window,
       coalesce(cur, 0)::BIGINT AS current_rows, coalesce(ch, 0)::BIGINT AS challenge_rows,
       coalesce(n, 0)::BIGINT AS scores, coalesce(late, 0)::BIGINT AS late_scores
FROM eval_suites LEFT JOIN r USING (suite_id) LEFT JOIN s USING (suite_id)
