-- The log's distinct entries whose run id is resolved.
SELECT DISTINCT * FROM check_log WHERE NOT regexp_matches(coalesce(run_id, ''), '\{\{|\}\}')
