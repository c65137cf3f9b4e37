-- The ordinary members of the mode dimension, without their hashed keys.
-- uses: silver_telework
SELECT mode_code, min(mode_name) AS mode_name,
       mode_code IN ('59805', '59806', '59807', '59808') AS is_telework,
       CASE WHEN mode_code = '59804' THEN '59803'
            WHEN mode_code = '59805' THEN '59804'
            WHEN mode_code IN ('59806', '59807', '59808') THEN '59805' END AS parent_code
FROM silver_telework
GROUP BY mode_code
