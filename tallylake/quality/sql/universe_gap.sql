-- People at work in the same quarter, by either table.
-- uses: silver_telework, silver_occupation
WITH totals AS (FROM silver_occupation WHERE activity_code = '47946' AND period_code = '202204')
SELECT territory_code, t.persons_k AS telework_k, o.persons_k AS occupation_k,
       occupation_k - telework_k AS gap_k, 100 * gap_k / nullif(telework_k, 0) AS gap_pct
FROM (FROM silver_telework WHERE mode_code = '59803') t
FULL JOIN (
    SELECT territory_code, persons_k FROM totals UNION ALL SELECT '1', sum(persons_k) FROM totals
) o USING (territory_code)
