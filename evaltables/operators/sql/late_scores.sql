-- Scores, late arrivals and the worst delay per suite and day.
WITH d AS (SELECT DISTINCT * FROM judge_scores)
SELECT suite_id, CAST(timezone('UTC', scored_at) AS DATE) AS score_date, count(*)::BIGINT AS total,
       count(*) FILTER (WHERE epoch_us(ingested_at) - epoch_us(scored_at) > 3600000000)::BIGINT AS late,
       max(epoch_us(ingested_at) - epoch_us(scored_at)) / 3600e6 AS max_delay_hours
FROM d GROUP BY ALL
