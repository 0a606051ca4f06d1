-- Histogram of distinct scores per model, type and value.
WITH d AS (SELECT DISTINCT * FROM judge_scores)
SELECT model_name, type, score, count(*)::BIGINT AS cnt FROM d WHERE score IS NOT NULL GROUP BY ALL
