-- Roles with at least 100 respondents, ranked by remote share.
-- uses: silver_respondents
WITH shares AS (
    SELECT span, dev_role, count(*) AS n, count(*) FILTER (arrangement = 'Remote') AS remote,
           if(n >= 100, remote / n, NULL) AS p,
           1.96 * sqrt(p * (1 - p) / n + 3.8416 / 4 / n / n) AS margin
    FROM (SELECT *, unnest(['2025', '2024-2025']) AS span FROM silver_respondents)
    WHERE working AND comparable AND dev_role IS NOT NULL AND contains(span, vintage::VARCHAR)
    GROUP BY span, dev_role
)
SELECT span, dev_role, n AS n_comparable, remote, n >= 100 AS publishable, 100 * p AS pct_remote,
       if(p = 0, 0, 100 * (p + 3.8416 / 2 / n - margin) / (1 + 3.8416 / n)) AS ci_low,
       100 * (p + 3.8416 / 2 / n + margin) / (1 + 3.8416 / n) AS ci_high,
       if(n >= 100, rank() OVER (PARTITION BY span ORDER BY p DESC NULLS LAST), NULL)::INT AS share_rank
FROM shares
