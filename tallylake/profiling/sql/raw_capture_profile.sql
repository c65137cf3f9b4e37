-- Blanks, distinct values, numeric range and violations of every raw answer column.
-- uses: answer_cells
WITH judged AS (
    SELECT *, CASE
        WHEN column_name = 'response_id' THEN coalesce(whole > 0, false)
        WHEN column_name IN ('comp_total', 'converted_comp_yearly', 'work_exp')
            THEN coalesce(amount >= 0, false)
        WHEN column_name = 'job_sat' THEN coalesce(amount BETWEEN 0 AND 10, false)
        WHEN column_name IN ('years_code', 'years_code_pro')
            THEN coalesce(answer IN ('Under 1 year', 'Over 50 years') OR whole >= 0, false)
    END AS keeps_rule
    FROM answer_cells
)
SELECT vintage, column_name, count(*) AS row_count, count(*) - count(answer) AS blank_count,
       count(DISTINCT answer) AS distinct_count,
       count(answer) > 0 AND count(answer) = count(amount) AS all_numeric,
       if(all_numeric, min(amount), NULL) AS min_number, if(all_numeric, max(amount), NULL) AS max_number,
       if(count(keeps_rule) > 0, count(answer) FILTER (NOT keeps_rule), NULL) AS violations,
       100 * (count(answer) - violations) / nullif(count(answer), 0) AS consistent_pct
FROM judged
GROUP BY vintage, column_name
