-- The single options of each multi-select column.
-- uses: multiselect_columns, answer_cells
WITH pieces AS (
    SELECT vintage, column_name, nullif(trim(unnest(string_split(answer, ';')), ' '), '') AS piece
    FROM answer_cells SEMI JOIN multiselect_columns USING (vintage, column_name)
)
SELECT vintage, column_name, count(DISTINCT piece) AS option_count,
       option_count > 256 OR count(*) FILTER (length(piece) > 512) > 0 AS truncated,
       if(truncated, [], list_sort(list_distinct(list(piece)))) AS option_list
FROM multiselect_columns LEFT JOIN pieces USING (vintage, column_name)
GROUP BY vintage, column_name
