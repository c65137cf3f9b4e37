-- The available telework estimates with their limits and readings.
-- uses: geography_members, mode_members
SELECT territory_code, mode_code, t.geo_level, geo_name, abbreviation, macro_region,
       m.mode_name, parent_code, is_telework, persons_k, persons_cv,
       CASE WHEN persons_cv <= 15 THEN 'Supports conclusion' WHEN persons_cv <= 30 THEN 'Use with caution'
            WHEN persons_cv > 30 THEN 'Transparency only' ELSE 'CV not published' END AS persons_reading,
       share_pct, share_cv,
       CASE WHEN share_cv <= 15 THEN 'Supports conclusion' WHEN share_cv <= 30 THEN 'Use with caution'
            WHEN share_cv > 30 THEN 'Transparency only' ELSE 'CV not published' END AS share_reading,
       if(share_cv IS NULL, NULL, share_pct * greatest(1 - 1.96 * share_cv / 100, 0)) AS ci_low,
       share_pct * (1 + 1.96 * share_cv / 100) AS ci_high
FROM silver_telework t
JOIN mode_members m USING (mode_code)
JOIN geography_members g
  ON g.geo_level = t.geo_level AND geo_code = if(territory_code = '1', 'Valdora', territory_code)
WHERE available
