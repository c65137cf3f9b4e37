-- The territories' series added up per quarter.
-- uses: tech_employment_growth
WITH totals AS (
    SELECT ref_year, ref_quarter, sum(g.persons_k) AS persons_k, sum(g.moving_avg) AS moving_avg,
           count(g.persons_k) AS with_value, count(g.moving_avg) AS with_average,
           (SELECT count(DISTINCT territory_code) FROM tech_employment_growth) AS all_territories
    FROM tech_employment_growth g
    GROUP BY ref_year, ref_quarter
)
SELECT *, with_average = all_territories AS complete FROM totals
