-- Shares per vintage at home and elsewhere.
-- uses: silver_respondents
WITH shares AS (
    SELECT vintage, place, arrangement, count(*) AS respondents,
           (sum(count(*)) OVER same_place)::BIGINT AS n_informed,
           (sum(count(*) FILTER (comparable)) OVER same_place)::BIGINT AS n,
           if(arrangement = 'Flexible', NULL, respondents / n) AS p,
           1.96 * sqrt(p * (1 - p) / n + 3.8416 / 4 / n / n) AS margin
    FROM (SELECT *, if(country = 'Valdora', 'Home', 'Rest') AS place FROM silver_respondents)
    WHERE working AND country IS NOT NULL AND arrangement <> 'Not informed'
    GROUP BY vintage, place, arrangement
    WINDOW same_place AS (PARTITION BY vintage, place)
)
SELECT vintage, place, arrangement, respondents, n_informed, n AS n_comparable,
       100 * p AS pct_comparable,
       100 * (p + 3.8416 / 2 / n - margin) / (1 + 3.8416 / n) AS ci_low,
       100 * (p + 3.8416 / 2 / n + margin) / (1 + 3.8416 / n) AS ci_high
FROM shares
