-- Differences between models on items that the same judge scored for both.
WITH s AS (SELECT DISTINCT * FROM judge_scores WHERE score BETWEEN 1 AND 5 AND judge IS NOT NULL),
m AS (SELECT type, item_id, judge, model_name, avg(score) AS mean FROM s GROUP BY type, item_id, judge, model_name),
d AS (SELECT a.type, a.model_name AS model_a, b.model_name AS model_b, a.item_id, avg(a.mean - b.mean) AS difference
      FROM m a JOIN m b ON a.type = b.type AND a.item_id = b.item_id AND a.judge = b.judge AND a.model_name < b.model_name
      GROUP BY a.type, a.model_name, b.model_name, a.item_id),
p AS (SELECT type, model_a, model_b, count(*)::BIGINT AS items, avg(difference) AS mean_diff,
             1.96 * stddev_samp(difference) / sqrt(count(*)) AS margin
      FROM d GROUP BY type, model_a, model_b)
SELECT type, model_a, model_b, items, mean_diff, mean_diff - margin AS low, mean_diff + margin AS high,
       CASE WHEN mean_diff - margin > 1e-9 THEN model_a WHEN mean_diff + margin < -1e-9 THEN model_b END AS better
FROM p
