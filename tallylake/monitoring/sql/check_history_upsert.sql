-- The last entry of each check in each run.
-- uses: resolved_entries
SELECT workspace_id,
       coalesce(nullif(nullif(trim(run_id, ' '), ''), 'manual'), 'manual-' || attempt_id) AS run_key,
       check_id, entry_id, attempt_id, stage, executed_at, outcome, measured, affected_rows
FROM resolved_entries
QUALIFY row_number() OVER (
    PARTITION BY workspace_id, run_key, check_id ORDER BY executed_at DESC, entry_id DESC) = 1
