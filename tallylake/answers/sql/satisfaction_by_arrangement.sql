-- The score's distribution per vintage and arrangement, and its mean standardised for experience.
-- uses: silver_respondents
WITH scored AS (
    SELECT *, count(*) OVER (PARTITION BY vintage, experience_band) AS weight
    FROM silver_respondents
    WHERE working AND vintage IN (2024, 2025) AND satisfaction IS NOT NULL
      AND arrangement <> 'Not informed'
),
standardised AS (
    SELECT vintage, arrangement, sum(band_mean * weight) / sum(weight) AS mean_standardised
    FROM (SELECT vintage, arrangement, experience_band, weight, avg(satisfaction) AS band_mean
          FROM scored GROUP BY ALL)
    GROUP BY ALL
)
SELECT vintage, arrangement, count(*) AS n, avg(satisfaction) AS mean_score,
       stddev_samp(satisfaction) AS std_dev, std_dev / sqrt(n) AS std_error,
       quantile_cont(satisfaction, 0.25) AS p25, quantile_cont(satisfaction, 0.5) AS p50,
       quantile_cont(satisfaction, 0.75) AS p75,
       100 * count(*) FILTER (satisfaction <= 4) / n AS pct_low,
       100 * count(*) FILTER (satisfaction > 4 AND satisfaction <= 7) / n AS pct_mid,
       100 * count(*) FILTER (satisfaction > 7) / n AS pct_high,
       min(mean_standardised) AS mean_standardised
FROM scored JOIN standardised USING (vintage, arrangement)
GROUP BY vintage, arrangement
