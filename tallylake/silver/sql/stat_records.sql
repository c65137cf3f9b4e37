-- The records of both statistics tables.
SELECT 'telework' AS dataset, * FROM telework_records
UNION ALL
SELECT 'occupation', * FROM occupation_records
