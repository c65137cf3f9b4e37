-- What the stream must end with: the open failures in the history of the whole log.
-- uses: check_history_upsert
SELECT workspace_id, run_key, count(*) AS checks, max(executed_at) AS last_executed_at,
       coalesce(list(check_id ORDER BY check_id) FILTER (outcome = 'failed'), []) AS failed_checks
FROM check_history_upsert
GROUP BY workspace_id, run_key
