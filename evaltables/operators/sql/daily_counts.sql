-- Rows per profile and UTC date of the window start.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, CAST(timezone('UTC', test_set_from) AS DATE) AS eval_date, count(*)::BIGINT AS eval_count
FROM staged GROUP BY ALL
