-- Shared cells, exact agreements and mean absolute difference per judge pair.
WITH cells AS (SELECT item_id, model_name, judge, avg(score) AS v FROM (SELECT DISTINCT * FROM judge_scores) WHERE score BETWEEN 1 AND 5 AND judge IS NOT NULL GROUP BY ALL)
SELECT a.judge AS judge_a, b.judge AS judge_b, count(*)::BIGINT AS cells,
       count(*) FILTER (WHERE a.v = b.v)::BIGINT AS exact_agree, avg(abs(a.v - b.v)) AS mean_abs_diff
FROM cells a JOIN cells b ON a.item_id = b.item_id AND a.model_name = b.model_name AND a.judge < b.judge
GROUP BY ALL
