-- Per judge and UTC week: counted scores, their mean, and the bias against other judges on shared answers.
WITH d AS (SELECT DISTINCT score_id, item_id, model_name, judge, score, scored_at FROM judge_scores
           WHERE score BETWEEN 1 AND 5 AND judge IS NOT NULL),
weekly AS (SELECT judge, date_trunc('week', CAST(timezone('UTC', scored_at) AS DATE)) AS week_start,
                  count(*) AS n, avg(score) AS mean_score FROM d GROUP BY ALL),
cells AS (SELECT item_id, model_name, judge, avg(score) AS v, min(scored_at) AS first_scored FROM d GROUP BY ALL),
o AS (SELECT judge, v, date_trunc('week', CAST(timezone('UTC', first_scored) AS DATE)) AS week_start,
             sum(v) OVER w AS s, count(*) OVER w AS k FROM cells WINDOW w AS (PARTITION BY item_id, model_name)),
bias AS (SELECT judge, week_start, count(*) AS cells, avg(v - (s - v) / (k - 1)) AS bias FROM o WHERE k >= 2 GROUP BY ALL)
SELECT judge, CAST(week_start AS DATE) AS week_start, n::BIGINT AS n, mean_score, coalesce(cells, 0)::BIGINT AS cells, bias
FROM weekly LEFT JOIN bias USING (judge, week_start)
