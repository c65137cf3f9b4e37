-- Workers without an arrangement, by tie and by what else they answered.
-- uses: silver_respondents
WITH blocks AS (
    SELECT record_id,
           count(answer) FILTER (column_name IN ('org_size', 'ic_or_pm')) AS workplace,
           count(answer) FILTER (column_name IN ('purchase_influence', 'industry', 'job_sat', 'country',
               'currency', 'language_have_worked_with', 'database_have_worked_with')) AS elsewhere
    FROM answer_cells
    GROUP BY record_id
),
paired AS (
    SELECT s.*, s.arrangement = 'Not informed' AS silent, workplace, elsewhere
    FROM silver_respondents s
    JOIN judged_sheets j ON j.vintage = s.vintage AND j.id = s.response_id AND reason IS NULL
    JOIN blocks USING (record_id)
    WHERE working
)
SELECT vintage, count(*) AS workers, count(*) FILTER (silent) AS missing,
       count(*) FILTER (employee) AS employees, count(*) FILTER (employee AND silent) AS employees_missing,
       count(*) FILTER (self_employed AND NOT employee) AS self_only,
       count(*) FILTER (self_employed AND NOT employee AND silent) AS self_only_missing,
       100 * employees_missing / nullif(employees, 0) AS pct_missing_employees,
       100 * self_only_missing / nullif(self_only, 0) AS pct_missing_self_only,
       count(*) FILTER (silent AND workplace = 0) AS block_empty,
       count(*) FILTER (silent AND workplace = 0 AND elsewhere > 0) AS answered_elsewhere
FROM paired
GROUP BY vintage
