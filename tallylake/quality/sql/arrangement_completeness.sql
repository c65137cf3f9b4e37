-- Missing arrangements among workers and others.
-- uses: silver_respondents
WITH counts AS (
    SELECT vintage, count(*) AS respondents,
           count(*) FILTER (arrangement = 'Not informed') AS missing,
           count(*) FILTER (working) AS workers,
           count(*) FILTER (working AND arrangement = 'Not informed') AS workers_missing,
           count(*) FILTER (employee) AS employees, count(*) FILTER (self_employed) AS self_employed,
           count(*) FILTER (professional) AS professionals
    FROM silver_respondents
    GROUP BY vintage
)
SELECT *, 100 * missing / respondents AS pct_missing,
       100 * workers_missing / nullif(workers, 0) AS pct_missing_workers,
       100 * (missing - workers_missing) / nullif(respondents - workers, 0) AS pct_missing_others,
       employees > 0 AND self_employed > 0 AND professionals > 0
           AND (vintage = 2025 OR pct_missing_workers < 1.05) AS passed
FROM counts
