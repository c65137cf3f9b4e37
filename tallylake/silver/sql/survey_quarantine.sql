-- The rejected sheets, with the value behind each rejection.
-- uses: judged_sheets
SELECT record_id, batch_id, vintage, reason,
       CASE WHEN reason IN ('bad_id', 'superseded') THEN response_id
            WHEN reason = 'unmapped_arrangement' THEN remote_work
            ELSE converted_comp_yearly END AS offending
FROM judged_sheets
WHERE reason IS NOT NULL
