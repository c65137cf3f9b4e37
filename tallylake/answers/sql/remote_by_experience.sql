-- The profiles summed over roles.
-- uses: remote_by_profile
WITH counts AS (
    SELECT vintage, experience_band, sum(n_comparable)::BIGINT AS n, sum(remote)::BIGINT AS k
    FROM remote_by_profile
    WHERE experience_band <> 'Not informed' AND n_comparable > 0
    GROUP BY ALL
)
SELECT vintage, experience_band,
       list_position(['0-2', '3-5', '6-10', '11-20', '21+'], experience_band)::INT AS band_order,
       n AS n_comparable, k AS remote, n >= 100 AS publishable,
       if(n >= 100, 100 * k / n, NULL) AS pct_remote
FROM counts
