-- The remote share at home and elsewhere over the last two vintages.
-- uses: silver_respondents
WITH shares AS (
    SELECT if(country = 'Valdora', 'Home', 'Rest') AS place, count(*) AS n,
           count(*) FILTER (arrangement = 'Remote') AS remote, remote / n AS p,
           1.96 * sqrt(p * (1 - p) / n + 3.8416 / 4 / n / n) AS margin
    FROM silver_respondents
    WHERE working AND comparable AND vintage IN (2024, 2025) AND country IS NOT NULL
    GROUP BY place
)
SELECT place, n AS n_comparable, remote, 100 * p AS pct_remote,
       if(p = 0, 0, 100 * (p + 3.8416 / 2 / n - margin) / (1 + 3.8416 / n)) AS ci_low,
       100 * (p + 3.8416 / 2 / n + margin) / (1 + 3.8416 / n) AS ci_high
FROM shares
