-- The current telework cells, one row per place and mode.
-- uses: stat_cell_parse
WITH cells AS (
    SELECT *, CASE WHEN amount = 0 THEN 'Exact' WHEN amount <= 5 THEN 'Excellent'
                   WHEN amount <= 15 THEN 'Good' WHEN amount <= 30 THEN 'Fair'
                   WHEN amount <= 50 THEN 'Poor' WHEN amount > 50 THEN 'Imprecise' END AS band
    FROM stat_cell_parse
    WHERE dataset = 'telework' AND status = 'current'
)
SELECT territory_code, category_code AS mode_code,
       if(territory_code = '1', 'country', 'territory') AS geo_level,
       min(territory_name) AS territory_name, min(category_name) AS mode_name, 2022 AS ref_year,
       max(amount) FILTER (variable_code = '4090') AS persons_k,
       max(cell_sign) FILTER (variable_code = '4090') AS persons_k_sign,
       max(amount) FILTER (variable_code = '4091') AS persons_cv,
       max(cell_sign) FILTER (variable_code = '4091') AS persons_cv_sign,
       max(band) FILTER (variable_code = '4091') AS persons_cv_band,
       max(amount) FILTER (variable_code = '12965') AS share_pct,
       max(cell_sign) FILTER (variable_code = '12965') AS share_pct_sign,
       max(amount) FILTER (variable_code = '12966') AS share_cv,
       max(cell_sign) FILTER (variable_code = '12966') AS share_cv_sign,
       max(band) FILTER (variable_code = '12966') AS share_cv_band,
       share_cv <= 15 AS reliable,
       NOT (territory_code <> '1' AND category_code IN ('59807', '59808')) AS available
FROM cells
GROUP BY territory_code, category_code
