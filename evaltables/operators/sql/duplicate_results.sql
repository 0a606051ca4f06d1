-- Result keys delivered more than once.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, suite_id, timezone('UTC', test_set_from) AS test_set_from, type,
       count(*)::BIGINT AS row_count, count(DISTINCT batch_id)::BIGINT AS batches,
       count(DISTINCT eval_json)::BIGINT AS payloads,
       timezone('UTC', min(created_at)) AS first_created, timezone('UTC', max(created_at)) AS last_created
FROM staged GROUP BY profile, suite_id, test_set_from, type HAVING count(*) > 1
