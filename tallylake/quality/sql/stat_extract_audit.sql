-- Each extract's label record, repeated cells and statuses.
-- uses: stat_cell_parse
WITH repeats AS (
    SELECT dataset, extract_id, count(*) FILTER (copies > 1) AS repeated_cells
    FROM (SELECT dataset, extract_id, count(*) FILTER (record_no > 0) AS copies
          FROM stat_records GROUP BY dataset, extract_id, nc, d1c, d2c, d3c, d4c)
    GROUP BY ALL
)
SELECT dataset, extract_id, bool_or(record_no = 0 AND figure IS NULL) AS header_ok,
       count(status) AS data_records, repeated_cells,
       count(*) FILTER (status = 'current') AS current_records,
       count(*) FILTER (status = 'superseded') AS superseded_records,
       count(*) FILTER (status NOT IN ('current', 'superseded')) AS rejected_records,
       header_ok AND repeated_cells = 0 AND rejected_records = 0 AS passed
FROM stat_figures
JOIN repeats USING (dataset, extract_id)
LEFT JOIN stat_cell_parse USING (dataset, extract_id, record_no)
GROUP BY dataset, extract_id, repeated_cells
