-- The names in each vintage's delivered headers.
SELECT DISTINCT vintage, column_name
FROM (SELECT vintage, unnest(column_names) AS column_name FROM survey_batches)
WHERE column_name IS NOT NULL
