-- The ordinary members of the geography dimension, without their hashed keys.
-- uses: silver_respondents, silver_telework, silver_occupation
SELECT 'country' AS geo_level, country AS geo_code, country AS geo_name, country,
       NULL AS abbreviation, NULL AS macro_region
FROM (SELECT country FROM silver_respondents WHERE country IS NOT NULL UNION SELECT 'Valdora')
UNION ALL
SELECT 'territory', territory_code, min(territory_name), 'Valdora', min(abbreviation),
       CASE territory_code[1] WHEN '1' THEN 'North' WHEN '2' THEN 'Northeast'
            WHEN '3' THEN 'Southeast' WHEN '4' THEN 'South' WHEN '5' THEN 'Centre-West' END
FROM (
    SELECT territory_code, territory_name FROM silver_telework
    UNION ALL
    SELECT territory_code, territory_name FROM silver_occupation
)
LEFT JOIN territories USING (territory_code)
WHERE territory_code <> '1'
GROUP BY territory_code
