-- One row per sheet and answer column: the trimmed answer, null if blank, and its numeric readings.
SELECT record_id, vintage, column_name,
       nullif(nullif(trim(cell, ' '), ''), 'NA') AS answer,
       CASE WHEN regexp_full_match(answer, '[+-]?[0-9]+') THEN try_cast(answer AS BIGINT) END AS whole,
       CASE WHEN regexp_full_match(answer, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(answer AS DOUBLE))
            THEN if(try_cast(answer AS DOUBLE) = 0, 0, try_cast(answer AS DOUBLE)) END AS amount
FROM survey_responses UNPIVOT INCLUDE NULLS (
    cell FOR column_name IN (COLUMNS(* EXCLUDE (record_id, batch_id, vintage, ingested_at)))
)
