-- Each label that was answered or has a rule.
-- uses: crosswalk_load, silver_question_grid
WITH answered AS (
    SELECT vintage, remote_work AS source_label, count(*) AS n
    FROM survey_responses
    WHERE trim(remote_work, ' ') NOT IN ('', 'NA')
    GROUP BY ALL
),
found AS (
    SELECT vintage, source_label, coalesce(n, 0) AS answers, arrangement,
           CASE WHEN arrangement IS NULL THEN 'unmapped' WHEN n IS NULL THEN 'unused'
                ELSE 'expected' END AS status
    FROM answered FULL JOIN (FROM crosswalk_load WHERE source_label IS NOT NULL) USING (vintage, source_label)
),
compared AS (
    SELECT f.*,
           CASE WHEN f.vintage - 1 IN (SELECT vintage FROM survey_responses)
                THEN answers > 0 AND earlier.n IS NULL END AS is_new,
           (SELECT count(DISTINCT trim(question, ' ')) <= 1 FROM silver_question_grid
            WHERE qname = 'remote_work') AS same_wording
    FROM found f
    LEFT JOIN answered earlier ON earlier.vintage = f.vintage - 1 AND earlier.source_label = f.source_label
)
SELECT *, status = 'expected' AND same_wording AS passed FROM compared
