-- Windows missing a task type, repeating one or holding an unknown type.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches),
per_type AS (SELECT profile, suite_id, test_set_from, type, count(*) AS n FROM staged GROUP BY ALL),
g AS (SELECT t.profile, suite_id, test_set_from, sum(n) AS cnt, list(type) AS types,
             list(type) FILTER (WHERE n > 1 OR NOT list_contains(p.task_types, type)) AS extra,
             any_value(p.task_types) AS task_types
      FROM per_type t JOIN eval_profiles p USING (profile) GROUP BY ALL)
SELECT profile, suite_id, timezone('UTC', test_set_from) AS test_set_from, cnt::BIGINT AS cnt,
       list_sort(list_filter(task_types, lambda x: NOT list_contains(types, x))) AS missing_types,
       list_sort(list_distinct(coalesce(extra, []))) AS extra_types
FROM g
WHERE cnt <> len(task_types) OR len(list_filter(task_types, lambda x: NOT list_contains(types, x))) > 0
      OR len(coalesce(extra, [])) > 0
