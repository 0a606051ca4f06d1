-- Suites, staged rows and bad payloads per owner.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
per AS (SELECT suite_id, count(*) FILTER (WHERE profile = 'current') AS cur, count(*) FILTER (WHERE profile = 'challenge') AS ch,
               count(*) FILTER (WHERE NOT (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))) AS bad FROM staged GROUP BY suite_id)
SELECT owner, count(*)::BIGINT AS suites, coalesce(sum(cur), 0)::BIGINT AS current_rows,
       coalesce(sum(ch), 0)::BIGINT AS challenge_rows, coalesce(sum(bad), 0)::BIGINT AS bad_json
FROM eval_suites LEFT JOIN per USING (suite_id) GROUP BY owner
