-- Each answer column's presence in headers, data and questionnaire.
-- uses: answer_cells, delivered_columns, silver_question_grid
WITH grid AS (
    SELECT unnest([2022, 2023, 2024, 2025]) AS vintage, column_name
    FROM (DESCRIBE survey_responses)
    WHERE column_type = 'VARCHAR'
),
counts AS (SELECT vintage, column_name, count(*) AS n, count(answer) AS filled FROM answer_cells GROUP BY ALL)
SELECT g.vintage, g.column_name, d.vintage IS NOT NULL AS in_header,
       coalesce(n, 0) AS row_count, coalesce(filled, 0) AS filled_rows,
       CASE WHEN NOT in_header THEN 'structural' WHEN filled_rows = 0 THEN 'total'
            WHEN filled_rows < row_count THEN 'partial' ELSE 'none' END AS absence,
       coalesce(q.asked, false) AS asked,
       (SELECT count(DISTINCT trim(w.question, ' ')) FROM silver_question_grid w
        WHERE w.qname = g.column_name) AS wordings
FROM grid g
LEFT JOIN counts USING (vintage, column_name)
LEFT JOIN delivered_columns d ON d.vintage = g.vintage AND d.column_name = g.column_name
LEFT JOIN silver_question_grid q ON q.vintage = g.vintage AND q.qname = g.column_name
