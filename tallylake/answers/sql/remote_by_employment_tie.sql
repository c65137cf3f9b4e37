-- The remote share per tie under both scenarios, with bounds and the standardised total.
-- uses: silver_respondents
WITH classified AS (
    SELECT *, CASE WHEN employee AND self_employed
                       THEN if(scenario = 'doubles_as_employee', 'Employee', 'Self-employed')
                   WHEN employee THEN 'Employee' ELSE 'Self-employed' END AS own_tie
    FROM (SELECT *, unnest(['doubles_as_employee', 'doubles_as_self_employed']) AS scenario
          FROM silver_respondents WHERE working)
),
counts AS (
    SELECT vintage, scenario, tie, count(*) AS workers,
           count(*) FILTER (employee AND self_employed) AS doubles,
           count(*) FILTER (arrangement = 'Not informed') AS m,
           count(*) FILTER (comparable) AS n,
           count(*) FILTER (arrangement = 'Remote') AS k,
           k / nullif(n, 0) AS p,
           1.96 * sqrt(p * (1 - p) / n + 3.8416 / 4 / n / n) AS margin
    FROM (SELECT *, unnest([own_tie, 'All']) AS tie FROM classified)
    GROUP BY vintage, scenario, tie
),
weights AS (
    SELECT c.vintage, c.scenario, c.tie, c.p, c.n / nullif(total.n, 0) AS weight
    FROM counts c JOIN counts total USING (vintage, scenario)
    WHERE c.tie <> 'All' AND total.tie = 'All'
),
standardised AS (
    SELECT own.vintage, scenario, 'All' AS tie, 100 * sum(own.p * standard.weight) AS pct_standardised
    FROM weights own JOIN weights standard USING (scenario, tie)
    WHERE standard.vintage = 2024
    GROUP BY own.vintage, scenario
)
SELECT vintage, scenario, tie, workers, doubles, m AS not_informed, n AS n_comparable, k AS remote,
       100 * m / workers AS pct_not_informed, 100 * c.p AS pct_remote,
       if(c.p = 0, 0, 100 * (c.p + 3.8416 / 2 / n - margin) / (1 + 3.8416 / n)) AS ci_low,
       100 * (c.p + 3.8416 / 2 / n + margin) / (1 + 3.8416 / n) AS ci_high,
       100 * weight AS tie_weight, pct_standardised,
       if(tie = 'All', 100 * k / nullif(n + m, 0), NULL) AS bound_low,
       if(tie = 'All', 100 * (k + m) / nullif(n + m, 0), NULL) AS bound_high
FROM counts c
LEFT JOIN weights USING (vintage, scenario, tie)
LEFT JOIN standardised USING (vintage, scenario, tie)
