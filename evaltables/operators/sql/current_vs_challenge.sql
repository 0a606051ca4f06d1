-- Models in use during each latest challenge window and whether a challenger won.
WITH staged AS (SELECT 'current' AS profile, * FROM current_eval_batches UNION ALL SELECT 'challenge' AS profile, * FROM challenge_eval_batches), latest AS (SELECT *, from_json(eval_json, '{"win_model":"VARCHAR","eval":[{"model_name":"VARCHAR","avg":"DOUBLE","min":"DOUBLE","max":"DOUBLE","std":"DOUBLE","task_duration_sec":"INTEGER"}]}') AS pl FROM (SELECT *, row_number() OVER (PARTITION BY profile, suite_id, test_set_from, type ORDER BY batch_id DESC) AS vr FROM staged) WHERE vr = 1 AND (eval_json IS NOT NULL AND json_valid(eval_json) AND NOT regexp_matches(eval_json, ',\s*[\]}]'))),
ch AS (SELECT suite_id, type, test_set_from, pl.win_model AS challenge_winner FROM latest WHERE profile = 'challenge'),
cu AS (SELECT suite_id, type, test_set_from, pl.win_model AS in_use, pl.eval[1].avg AS score FROM latest WHERE profile = 'current'),
j AS (SELECT ch.suite_id, ch.type, ch.test_set_from, any_value(ch.challenge_winner) AS challenge_winner,
             list_sort(list_distinct(list(cu.in_use))) AS in_use_models, avg(cu.score) AS in_use_avg
      FROM ch LEFT JOIN cu ON cu.suite_id = ch.suite_id AND cu.type = ch.type
           AND cu.test_set_from >= ch.test_set_from AND cu.test_set_from < ch.test_set_from + INTERVAL 6 HOUR
      GROUP BY ch.suite_id, ch.type, ch.test_set_from)
SELECT suite_id, timezone('UTC', test_set_from) AS test_set_from, type, in_use_models, in_use_avg, challenge_winner,
       CASE WHEN len(in_use_models) = 0 OR challenge_winner IS NULL THEN NULL
            ELSE NOT list_contains(in_use_models, challenge_winner) END AS challenger_wins
FROM j
