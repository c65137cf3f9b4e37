-- The respondents with an arrangement, once for each population base that they belong to.
-- uses: silver_respondents
SELECT 'all_informed' AS base, * FROM silver_respondents WHERE arrangement <> 'Not informed'
UNION ALL
SELECT 'working', * FROM silver_respondents WHERE arrangement <> 'Not informed' AND working
