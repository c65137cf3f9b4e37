-- Territorial estimates per measure, mode and precision band.
-- uses: silver_telework
WITH measured AS (
    SELECT mode_code, unnest(['persons', 'share']) AS measure, unnest([persons_cv, share_cv]) AS cv,
           coalesce(unnest([persons_cv_band, share_cv_band]), 'Not published') AS cv_band
    FROM silver_telework
    WHERE available AND geo_level = 'territory'
)
SELECT measure, mode_code, cv_band, count(*) AS estimates, min(cv) AS min_cv, max(cv) AS max_cv,
       coalesce(max(max(cv)) OVER (PARTITION BY measure) <= 1, false) AS unit_suspect
FROM measured
GROUP BY measure, mode_code, cv_band
