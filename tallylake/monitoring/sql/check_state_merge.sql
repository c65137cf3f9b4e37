-- Each check's last version, unless a later attempt owns its layer.
-- uses: resolved_entries
WITH attempts AS (
    SELECT workspace_id, attempt_id, stage,
           row_number() OVER (PARTITION BY workspace_id ORDER BY max(executed_at), attempt_id, stage) AS turn
    FROM resolved_entries
    GROUP BY workspace_id, attempt_id, stage
),
last_versions AS (
    SELECT * FROM resolved_entries JOIN attempts USING (workspace_id, attempt_id, stage)
    QUALIFY row_number() OVER (PARTITION BY workspace_id, check_id ORDER BY turn DESC, entry_id DESC) = 1
)
SELECT workspace_id, check_id, entry_id, attempt_id, layer, executed_at, outcome, affected_rows,
       if(rule_type IS NULL AND starts_with(check_id, 'C15'), 'rule', rule_type) AS rule_type
FROM last_versions v
WHERE layer IS NULL OR NOT EXISTS (
    FROM attempts a
    WHERE a.workspace_id = v.workspace_id AND a.turn > v.turn AND (a.stage = 'facts') = (v.layer = 'gold')
)
