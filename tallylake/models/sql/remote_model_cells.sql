-- Workers and remote workers per combination of the model's factors.
-- uses: silver_respondents
SELECT vintage,
       CASE WHEN employee AND self_employed THEN 'Both' WHEN employee THEN 'Employee'
            ELSE 'Self-employed' END AS tie,
       if(country = 'Valdora', 'Home', 'Rest') AS place, experience_band,
       count(*) AS n, count(*) FILTER (arrangement = 'Remote') AS remote
FROM silver_respondents
WHERE working AND comparable AND country IS NOT NULL AND experience_band IS NOT NULL
GROUP BY ALL
