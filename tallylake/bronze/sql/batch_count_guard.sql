-- Declared against loaded rows, per delivery.
WITH loaded AS (SELECT batch_id, count(*) AS n FROM survey_responses GROUP BY batch_id)
SELECT coalesce(b.batch_id, l.batch_id) AS batch_id,
       declared_rows,
       coalesce(n, 0) AS loaded_rows,
       loaded_rows - declared_rows AS difference,
       CASE WHEN b.batch_id IS NULL THEN 'unlisted'
            WHEN loaded_rows = 0 THEN 'not_delivered'
            WHEN declared_rows IS NULL THEN 'undeclared'
            WHEN difference <> 0 THEN 'mismatch'
            ELSE 'ok' END AS verdict
FROM survey_batches b FULL JOIN loaded l ON b.batch_id = l.batch_id
