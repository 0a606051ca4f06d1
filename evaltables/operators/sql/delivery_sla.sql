-- Deliveries per profile, suite and day, on time within the lag, and the worst delay beyond it.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
d AS (SELECT DISTINCT s.profile, batch_id, suite_id, test_set_from, type,
             (epoch_us(s.created_at) - epoch_us(test_set_to)) / 60e6 - p.lag_minutes AS delay_minutes
      FROM staged s JOIN eval_profiles p USING (profile))
SELECT profile, suite_id, CAST(timezone('UTC', test_set_from) AS DATE) AS eval_date, count(*)::BIGINT AS results,
       count(*) FILTER (WHERE delay_minutes <= 0)::BIGINT AS on_time,
       (count(*) FILTER (WHERE delay_minutes <= 0))::DOUBLE / count(*) AS on_time_share,
       max(delay_minutes) AS worst_delay_minutes
FROM d GROUP BY ALL
