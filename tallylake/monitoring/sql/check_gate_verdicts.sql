-- Each attempt's checks against the declared set and the allowed words.
WITH reported AS (
    SELECT *, regexp_full_match(check_id,
                  if(stage = 'facts', 'C15\.[123]', 'C(0[1-9]|1[0-46-9]|2[0-9]|30)')) AS declared
    FROM check_log
    QUALIFY row_number() OVER (
        PARTITION BY workspace_id, attempt_id, stage, check_id ORDER BY entry_id DESC) = 1
)
SELECT workspace_id, attempt_id, stage, count(*) AS checks,
       if(stage = 'facts', 3, 29) - count(*) FILTER (declared) AS missing,
       count(*) FILTER (NOT declared) AS extra,
       count(*) - count(*) FILTER (
           outcome IN ('passed', 'failed', 'review', 'explained', 'measured', 'recorded')
           AND check_class IN ('real_problem', 'defensive_guard')) AS invalid,
       count(*) FILTER (outcome = 'failed') AS failed,
       count(*) FILTER (outcome = 'review' AND check_class = 'defensive_guard') AS open_guards,
       CASE WHEN missing > 0 OR extra > 0 THEN 'wrong_set' WHEN invalid > 0 THEN 'invalid'
            WHEN failed > 0 OR open_guards > 0 THEN 'blocked' ELSE 'go' END AS verdict
FROM reported
GROUP BY workspace_id, attempt_id, stage
