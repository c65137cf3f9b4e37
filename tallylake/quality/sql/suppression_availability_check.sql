-- The signs and the availability of each measure.
-- uses: silver_telework, silver_occupation
WITH measures(dataset, measure) AS (
    VALUES ('telework', 'persons_k'), ('telework', 'persons_cv'), ('telework', 'share_pct'),
           ('telework', 'share_cv'), ('occupation', 'persons_k')
),
figures AS (
    SELECT 'telework' AS dataset, unnest(['persons_k', 'persons_cv', 'share_pct', 'share_cv']) AS measure,
           unnest([persons_k, persons_cv, share_pct, share_cv]) AS amount,
           unnest([persons_k_sign, persons_cv_sign, share_pct_sign, share_cv_sign]) AS mark, available
    FROM silver_telework
    UNION ALL
    SELECT 'occupation', 'persons_k', persons_k, persons_k_sign, true FROM silver_occupation
)
SELECT dataset, measure, count(available) AS cells,
       count(*) FILTER (mark = 'x') AS suppressed, count(*) FILTER (mark = '-') AS true_zero,
       count(*) FILTER (mark = '..') AS not_applicable, count(*) FILTER (mark = '...') AS not_available,
       count(amount) FILTER (mark = 'x') AS suppressed_with_value,
       count(*) FILTER (NOT available) AS off_level,
       count(amount) FILTER (NOT available) AS off_level_with_value,
       suppressed_with_value = 0 AS passed
FROM measures LEFT JOIN figures USING (dataset, measure)
GROUP BY dataset, measure
