-- Remote and hybrid shares per vintage, role and experience band.
-- uses: silver_respondents
WITH shares AS (
    SELECT vintage, dev_role, coalesce(experience_band, 'Not informed') AS band,
           count(*) AS n_informed, count(*) FILTER (comparable) AS n,
           count(*) FILTER (arrangement = 'Remote') AS remote,
           count(*) FILTER (arrangement = 'Hybrid') AS hybrid,
           remote / nullif(n, 0) AS p, 1.96 * sqrt(p * (1 - p) / n + 3.8416 / 4 / n / n) AS margin
    FROM silver_respondents
    WHERE working AND dev_role IS NOT NULL AND arrangement <> 'Not informed'
    GROUP BY vintage, dev_role, band
)
SELECT vintage, dev_role, band AS experience_band, n_informed, n AS n_comparable, remote, hybrid,
       100 * p AS pct_remote, 100 * hybrid / nullif(n, 0) AS pct_hybrid,
       100 * (remote + hybrid) / nullif(n, 0) AS pct_non_onsite,
       if(p = 0, 0, 100 * (p + 3.8416 / 2 / n - margin) / (1 + 3.8416 / n)) AS ci_low,
       100 * (p + 3.8416 / 2 / n + margin) / (1 + 3.8416 / n) AS ci_high
FROM shares
