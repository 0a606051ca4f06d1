-- Distinct scores breaking a rule, with the broken rules in order.
WITH d AS (SELECT DISTINCT * FROM judge_scores),
r AS (SELECT score_id, suite_id, list_filter([
        CASE WHEN score IS NULL OR score < p.score_min OR score > p.score_max THEN 'score' END,
        CASE WHEN model_name IS NULL OR model_name NOT IN (SELECT model_name FROM model_pool) THEN 'model' END,
        CASE WHEN type IS NULL OR NOT list_contains(p.task_types, type) THEN 'type' END,
        CASE WHEN judge IS NULL THEN 'judge' END,
        CASE WHEN task_duration_sec IS NULL OR task_duration_sec < p.duration_min OR task_duration_sec > p.duration_max THEN 'duration' END,
        CASE WHEN ingested_at < scored_at THEN 'time' END], lambda x: x IS NOT NULL) AS reasons
      FROM d, (SELECT * FROM eval_profiles WHERE profile = 'current') p)
SELECT * FROM r WHERE len(reasons) > 0
