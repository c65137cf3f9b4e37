-- Remote and hybrid workers against onsite ones.
-- uses: satisfaction_by_arrangement
SELECT vintage, own.arrangement,
       own.mean_score - onsite.mean_score AS diff_mean,
       own.mean_standardised - onsite.mean_standardised AS diff_standardised,
       own.pct_high - onsite.pct_high AS diff_pct_high,
       sqrt(((own.n - 1) * own.std_dev ** 2 + (onsite.n - 1) * onsite.std_dev ** 2)
            / (own.n + onsite.n - 2)) AS pooled_sd,
       diff_mean / nullif(pooled_sd, 0) AS cohens_d,
       diff_standardised / nullif(pooled_sd, 0) AS cohens_d_standardised
FROM satisfaction_by_arrangement own JOIN satisfaction_by_arrangement onsite USING (vintage)
WHERE own.arrangement IN ('Remote', 'Hybrid') AND onsite.arrangement = 'Onsite'
