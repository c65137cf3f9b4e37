-- Respondents per answered label and the arrangement that it became.
-- uses: silver_respondents
SELECT vintage, if(trim(arrangement_source, ' ') IN ('', 'NA'), NULL, arrangement_source) AS source_label,
       arrangement, count(*) AS respondents, count(*) FILTER (working) AS workers
FROM silver_respondents
GROUP BY ALL
