-- Sector employment times each rate, per territory and by three national methods.
-- uses: silver_respondents, silver_telework, silver_occupation
WITH bases AS (
    SELECT territory_code, persons_k AS base_k
    FROM silver_occupation
    WHERE activity_code = '56624' AND period_code = '202204'
),
rates AS (
    SELECT territory_code, if(mode_code = '59805', 'A', 'B') AS scenario, share_pct AS rate_pct, share_cv
    FROM silver_telework
    WHERE mode_code IN ('59804', '59805')
),
applied AS (
    SELECT scenario, 'territory' AS method, territory_code, base_k, rate_pct, share_cv
    FROM rates JOIN bases USING (territory_code)
    WHERE territory_code IN (SELECT territory_code FROM rates WHERE scenario = 'B')
    UNION ALL
    SELECT scenario, 'national_rate', '1', (SELECT sum(base_k) FROM bases), rate_pct, share_cv
    FROM rates
    WHERE territory_code = '1'
    UNION ALL
    SELECT 'C', 'survey_rate', '1', (SELECT sum(base_k) FROM bases),
           100 * avg((arrangement IN ('Remote', 'Hybrid'))::INT), NULL
    FROM silver_respondents
    WHERE working AND vintage = 2022 AND country = 'Valdora' AND arrangement <> 'Not informed'
),
estimates AS (
    SELECT * EXCLUDE (share_cv), base_k * rate_pct / 100 AS estimate_k,
           estimate_k * (1 - 1.96 * share_cv / 100) AS low_k,
           estimate_k * (1 + 1.96 * share_cv / 100) AS high_k
    FROM applied
),
with_sums AS (
    SELECT * FROM estimates
    UNION ALL
    SELECT scenario, 'sum_of_territories', '1', sum(base_k), NULL, sum(estimate_k), sum(low_k), sum(high_k)
    FROM estimates
    WHERE method = 'territory'
    GROUP BY scenario
)
SELECT e.*, persons_k AS ceiling_k, estimate_k > persons_k AS exceeds
FROM with_sums e JOIN silver_telework t ON t.territory_code = e.territory_code AND mode_code = '59804'
