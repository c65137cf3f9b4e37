-- Every delivered answer column tried against every question of its vintage.
-- uses: delivered_columns
WITH questions AS (
    SELECT *, regexp_replace(lower(question), '<[^>]+>', ' ', 'g') AS wording,
           coalesce(selector, '') = '' AS no_selector,
           vintage IN (SELECT vintage FROM survey_responses WHERE ai_agent_external LIKE '%;%') AS seen
    FROM survey_questions
)
SELECT vintage, column_name, CASE
    WHEN bool_or(qtype = 'MC' AND qname = column_name AND (selector = 'MAVR'
        OR (no_selector AND regexp_matches(wording, '\b(select|check) all that apply\b')))) THEN 'declared'
    WHEN bool_or(qtype = 'MC' AND qname = column_name AND qname = 'ai_agent_external' AND no_selector
        AND contains(wording, 'any of the following') AND seen) THEN 'observed'
    WHEN bool_or(qtype = 'Matrix' AND regexp_full_match(column_name, CASE
        WHEN qname IN ('language', 'database') THEN qname || '_(have_worked_with|want_to_work_with|admired)'
        WHEN qname = 'op_sys' THEN 'op_sys_(personal|professional)_use'
        WHEN qname = 'ai_tool' THEN 'ai_tool_currently_using' END)) THEN 'matrix'
    END AS basis
FROM delivered_columns JOIN questions USING (vintage)
WHERE column_name IN (SELECT column_name FROM (DESCRIBE survey_responses) WHERE column_type = 'VARCHAR')
GROUP BY vintage, column_name
HAVING basis IS NOT NULL
