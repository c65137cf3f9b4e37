-- The start, checks and failures of each run in the history.
-- uses: check_history_upsert
SELECT workspace_id, run_key, min(executed_at) AS started_at, count(*) AS checks,
       count(*) FILTER (outcome = 'failed') AS failed, bool_or(stage = 'facts') AS reached_facts
FROM check_history_upsert
GROUP BY workspace_id, run_key
