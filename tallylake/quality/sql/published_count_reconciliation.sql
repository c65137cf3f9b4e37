-- The gap between delivered and published rows, against four possible causes.
-- uses: answer_cells
WITH sheets AS (
    SELECT vintage, count(answer) FILTER (column_name <> 'response_id') AS answers,
           count(answer) FILTER (column_name = 'main_branch') = 0 AS blank_branch
    FROM answer_cells
    GROUP BY vintage, record_id
),
repeats AS (
    SELECT vintage, count(*) FILTER (copies > 1) AS repeated_ids
    FROM (SELECT vintage, count(*) AS copies FROM survey_responses GROUP BY vintage, response_id)
    GROUP BY vintage
),
published AS (SELECT vintage, sum(published_rows)::BIGINT AS published_rows FROM survey_batches GROUP BY ALL)
SELECT vintage, count(*) AS delivered_rows, published_rows, delivered_rows - published_rows AS gap,
       count(*) FILTER (answers = 0) AS no_answer_rows, count(*) FILTER (answers <= 3) AS few_answer_rows,
       count(*) FILTER (blank_branch) AS blank_branch_rows, repeated_ids,
       gap IN (no_answer_rows, few_answer_rows, blank_branch_rows, repeated_ids) AS explained
FROM sheets JOIN repeats USING (vintage) LEFT JOIN published USING (vintage)
GROUP BY vintage, published_rows, repeated_ids
