-- Exact quartiles, fences and outliers of the raw numeric answers.
-- uses: answer_cells
WITH fences AS (
    SELECT vintage, column_name, count(amount) AS n,
           quantile_cont(amount, 0.25) AS q1, quantile_cont(amount, 0.75) AS q3,
           q1 - 1.5 * (q3 - q1) AS fence_low, q3 + 1.5 * (q3 - q1) AS fence_high
    FROM answer_cells
    WHERE column_name IN ('converted_comp_yearly', 'years_code', 'years_code_pro', 'work_exp', 'job_sat')
    GROUP BY vintage, column_name
)
SELECT fences.*, sum((amount < fence_low OR amount > fence_high)::INT)::BIGINT AS outliers
FROM fences JOIN answer_cells USING (vintage, column_name)
GROUP BY ALL
