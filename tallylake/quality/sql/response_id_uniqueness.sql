-- Repeated and shared numeric ids per vintage.
-- uses: answer_cells
WITH ids AS (
    SELECT vintage, whole, count(*) OVER (PARTITION BY vintage, whole) AS in_vintage,
           count(*) OVER (PARTITION BY whole) AS overall
    FROM answer_cells
    WHERE column_name = 'response_id'
)
SELECT vintage, count(*) AS row_count, count(*) - count(whole) AS bad_ids,
       count(DISTINCT whole) AS distinct_ids,
       count(DISTINCT whole) FILTER (in_vintage > 1) AS repeated_ids,
       count(whole) - distinct_ids AS surplus_rows,
       count(DISTINCT whole) FILTER (overall > in_vintage) AS shared_ids,
       repeated_ids = 0 AND shared_ids > 0 AS passed
FROM ids
GROUP BY vintage
