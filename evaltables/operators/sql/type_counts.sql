-- Rows per profile and exact stored type.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT profile, type, count(*)::BIGINT AS cnt FROM staged GROUP BY ALL
