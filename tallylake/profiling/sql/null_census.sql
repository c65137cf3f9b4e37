-- Missing values per column: blanks in the raw tables, nulls in Silver.
-- uses: silver_respondents, silver_telework, silver_occupation
WITH counts AS (
    SELECT 'survey_responses' AS table_name, count(*) AS row_count,
           count(nullif(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''), 'NA')) FROM survey_responses
    UNION ALL BY NAME
    SELECT 'survey_questions' AS table_name, count(*) AS row_count,
           count(nullif(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''), 'NA')) FROM survey_questions
    UNION ALL BY NAME
    SELECT 'telework_records' AS table_name, count(*) AS row_count,
           count(nullif(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''), 'NA')) FROM telework_records
    UNION ALL BY NAME
    SELECT 'occupation_records' AS table_name, count(*) AS row_count,
           count(nullif(nullif(trim(COLUMNS(*)::VARCHAR, ' '), ''), 'NA')) FROM occupation_records
    UNION ALL BY NAME
    SELECT 'silver_respondents' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) FROM silver_respondents
    UNION ALL BY NAME
    SELECT 'silver_telework' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) FROM silver_telework
    UNION ALL BY NAME
    SELECT 'silver_occupation' AS table_name, count(*) AS row_count,
           count(COLUMNS(*)) FROM silver_occupation
)
SELECT table_name, column_name, if(table_name LIKE 'silver%', 'silver', 'bronze') AS layer,
       row_count, row_count - filled AS missing_count
FROM counts UNPIVOT (filled FOR column_name IN (COLUMNS(* EXCLUDE (table_name, row_count))))
