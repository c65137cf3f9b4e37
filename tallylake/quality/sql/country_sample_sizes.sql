-- Usable respondents per vintage and country.
-- uses: silver_respondents
SELECT vintage, country, country = 'Valdora' AS is_home, count(*) AS respondents,
       count(*) FILTER (arrangement <> 'Not informed') AS informed,
       count(*) FILTER (working AND comparable) AS n_comparable, n_comparable >= 100 AS publishable
FROM silver_respondents
WHERE country IS NOT NULL
GROUP BY vintage, country
