-- Every raw sheet with its numbers, its arrangement, and the reason why it is rejected, if any.
-- uses: answer_cells, crosswalk_load
WITH numbers AS (
    SELECT record_id,
           max(whole) FILTER (column_name = 'response_id') AS id,
           max(whole) FILTER (column_name = 'years_code') AS whole_years,
           max(amount) FILTER (column_name = 'converted_comp_yearly') AS pay,
           max(amount) FILTER (column_name = 'job_sat') AS score
    FROM answer_cells
    WHERE column_name IN ('response_id', 'years_code', 'converted_comp_yearly', 'job_sat')
    GROUP BY record_id
)
SELECT r.*, id, whole_years, pay, score, arrangement,
       CASE WHEN id IS NULL THEN 'bad_id'
            WHEN row_number() OVER newest_first > 1 THEN 'superseded'
            WHEN arrangement IS NULL THEN 'unmapped_arrangement'
            WHEN pay < 0 THEN 'negative_pay' END AS reason
FROM survey_responses r
JOIN numbers USING (record_id)
LEFT JOIN crosswalk_load c
  ON c.vintage = r.vintage
 AND source_label IS NOT DISTINCT FROM if(trim(remote_work, ' ') IN ('', 'NA'), NULL, remote_work)
WINDOW newest_first AS (PARTITION BY r.vintage, id ORDER BY ingested_at DESC, record_id DESC)
