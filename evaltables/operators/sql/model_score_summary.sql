-- Count, mean, spread, extremes and mean duration per model and type.
WITH d AS (SELECT DISTINCT * FROM judge_scores)
SELECT model_name, type, count(*)::BIGINT AS n, avg(score) AS mean_score,
       CASE WHEN count(*) = 1 THEN 0.0 ELSE stddev_samp(score) END AS std_score,
       min(score) AS min_score, max(score) AS max_score, avg(task_duration_sec) AS mean_duration
FROM d WHERE score BETWEEN 1 AND 5 GROUP BY ALL
