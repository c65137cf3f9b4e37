-- The moving average per territory, joined to itself one year earlier.
-- uses: silver_occupation
WITH averaged AS (
    SELECT territory_code, ref_year, ref_quarter, persons_k,
           (lag(persons_k, 3) OVER series + lag(persons_k, 2) OVER series
            + lag(persons_k, 1) OVER series + persons_k) / 4 AS moving_avg
    FROM silver_occupation
    WHERE tech_proxy
    WINDOW series AS (PARTITION BY territory_code ORDER BY period_code)
)
SELECT own.*, earlier.moving_avg AS previous_avg,
       100 * (own.moving_avg - previous_avg) / nullif(previous_avg, 0) AS growth_pct
FROM averaged own
LEFT JOIN averaged earlier
  ON earlier.territory_code = own.territory_code
 AND earlier.ref_year = own.ref_year - 1 AND earlier.ref_quarter = own.ref_quarter
