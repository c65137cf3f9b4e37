-- Shares per vintage and base, with Wilson limits in their textbook form.
-- uses: informed_by_base
WITH shares AS (
    SELECT vintage, base, arrangement, count(*) AS respondents,
           (sum(count(*)) OVER same_base)::BIGINT AS n_informed,
           (sum(count(*) FILTER (comparable)) OVER same_base)::BIGINT AS n,
           if(arrangement = 'Flexible', NULL, respondents / n) AS p,
           1.96 * sqrt(p * (1 - p) / n + 3.8416 / 4 / n / n) AS margin
    FROM informed_by_base
    GROUP BY vintage, base, arrangement
    WINDOW same_base AS (PARTITION BY vintage, base)
)
SELECT vintage, base, arrangement, respondents, n_informed, n AS n_comparable,
       100 * respondents / n_informed AS pct_informed, 100 * p AS pct_comparable,
       100 * (p + 3.8416 / 2 / n - margin) / (1 + 3.8416 / n) AS ci_low,
       100 * (p + 3.8416 / 2 / n + margin) / (1 + 3.8416 / n) AS ci_high
FROM shares
