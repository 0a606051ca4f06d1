-- Rows per profile, 0 for an empty table.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches)
SELECT p.profile, coalesce(c.cnt, 0)::BIGINT AS cnt
FROM (VALUES ('current'), ('challenge')) p(profile)
LEFT JOIN (SELECT profile, count(*) AS cnt FROM staged GROUP BY profile) c USING (profile)
