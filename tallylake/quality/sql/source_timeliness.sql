-- The periods that each source covers.
-- uses: silver_respondents, silver_telework, silver_occupation
WITH coverage AS (
    SELECT 'survey' AS dataset, min(vintage) AS first_year, max(vintage) AS last_year,
           NULL::INT AS last_quarter, count(DISTINCT vintage) AS periods
    FROM silver_respondents
    UNION ALL
    SELECT 'telework', min(ref_year), max(ref_year), NULL, count(DISTINCT ref_year) FROM silver_telework
    UNION ALL
    SELECT 'occupation', min(ref_year), max(ref_year), arg_max(ref_quarter, period_code),
           count(DISTINCT period_code)
    FROM silver_occupation
)
SELECT *, (SELECT max(vintage) FROM silver_respondents) - last_year AS years_behind_survey FROM coverage
