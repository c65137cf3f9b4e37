-- Shares within each vintage and size band.
-- uses: silver_respondents
SELECT vintage, size_band, arrangement, size_band = 1 AS is_solo, count(*) AS respondents,
       (sum(count(*)) OVER band)::BIGINT AS n_band,
       100 * respondents / n_band AS pct_in_band,
       100 * (sum(count(*) FILTER (arrangement IN ('Remote', 'Hybrid'))) OVER band) / n_band
           AS pct_non_onsite
FROM silver_respondents
WHERE working AND arrangement <> 'Not informed' AND size_band IS NOT NULL
GROUP BY vintage, size_band, arrangement
WINDOW band AS (PARTITION BY vintage, size_band)
