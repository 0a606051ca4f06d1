-- Ten lowest-scoring items per suite among items with at least three scores.
WITH d AS (SELECT DISTINCT * FROM judge_scores),
i AS (SELECT suite_id, item_id, count(*)::BIGINT AS n, avg(score) AS mean_score FROM d WHERE score BETWEEN 1 AND 5 GROUP BY ALL HAVING count(*) >= 3),
r AS (SELECT *, row_number() OVER (PARTITION BY suite_id ORDER BY mean_score, item_id) AS rank FROM i)
SELECT suite_id, rank::INTEGER AS rank, item_id, n, mean_score FROM r WHERE rank <= 10
