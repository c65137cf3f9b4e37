-- The years and quarters with data, and the Unknown member.
-- uses: silver_respondents, silver_telework, silver_occupation
SELECT vintage * 10 AS period_key, 'year' AS period_type, vintage AS ref_year,
       NULL::INT AS ref_quarter, vintage::VARCHAR AS period_label
FROM (SELECT vintage FROM silver_respondents UNION SELECT ref_year FROM silver_telework)
UNION
SELECT ref_year * 10 + ref_quarter, 'quarter', ref_year, ref_quarter, ref_year || 'T' || ref_quarter
FROM silver_occupation
UNION
SELECT -1, 'Unknown', NULL, NULL, 'Unknown'
