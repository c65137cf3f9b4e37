-- The distinct values of each raw answer column, if there are at most 256.
-- uses: answer_cells
SELECT vintage, column_name, count(DISTINCT answer) > 256 AS truncated,
       if(truncated, [], list_sort(list_distinct(list(answer)))) AS observed
FROM answer_cells
GROUP BY vintage, column_name
