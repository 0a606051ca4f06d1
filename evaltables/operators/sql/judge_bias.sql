-- Mean difference between a judge's cell value and the other judges' mean, per judge and model.
WITH cells AS (SELECT item_id, model_name, judge, avg(score) AS v FROM (SELECT DISTINCT * FROM judge_scores) WHERE score BETWEEN 1 AND 5 AND judge IS NOT NULL GROUP BY ALL),
o AS (SELECT judge, model_name, v, sum(v) OVER w AS s, count(*) OVER w AS n FROM cells WINDOW w AS (PARTITION BY item_id, model_name))
SELECT judge, model_name, count(*)::BIGINT AS cells, avg(v - (s - v) / (n - 1)) AS bias FROM o WHERE n >= 2 GROUP BY ALL
