-- Tails, extremes, mean and quantiles of pay per vintage.
-- uses: silver_respondents
SELECT vintage, count(*) AS n, count(*) FILTER (pay < 1000) AS below,
       count(*) FILTER (pay > 1000000) AS above, below + above AS flagged,
       min(pay) AS min_pay, max(pay) AS max_pay, avg(pay) AS mean_pay,
       quantile_cont(pay, 0.01) AS p01, quantile_cont(pay, 0.25) AS p25,
       quantile_cont(pay, 0.5) AS p50, quantile_cont(pay, 0.75) AS p75,
       quantile_cont(pay, 0.99) AS p99
FROM silver_respondents
WHERE pay IS NOT NULL
GROUP BY vintage
