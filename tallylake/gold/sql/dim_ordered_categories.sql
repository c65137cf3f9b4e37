-- The arrangements and company sizes in display order.
-- uses: crosswalk_load
WITH members(dimension, member_key, member_name, in_series, staff_min, staff_max) AS (
    SELECT 'dim_arrangement',
           list_position(['Remote', 'Hybrid', 'Onsite', 'Flexible', 'Not informed'], arrangement),
           arrangement, bool_and(in_series), NULL, NULL
    FROM crosswalk_load
    GROUP BY arrangement
    UNION ALL
    SELECT 'dim_arrangement', -1, 'Unknown', false, NULL, NULL
    UNION ALL
    SELECT 'dim_company_size', band, band_name, NULL, fewest, most
    FROM (VALUES (1, 'Solo', 1, 1), (2, 'Under 20', NULL, 19), (3, '20-99', 20, 99),
                 (4, '100-499', 100, 499), (5, '500-999', 500, 999), (6, '1000-4999', 1000, 4999),
                 (7, '5000-9999', 5000, 9999), (8, '10000+', 10000, NULL), (9, 'Unsure', NULL, NULL),
                 (-2, 'Not informed', NULL, NULL), (-1, 'Unknown', NULL, NULL)
         ) sizes(band, band_name, fewest, most)
)
SELECT dimension, member_key::INT AS member_key, member_name,
       CASE member_key WHEN -1 THEN 99 WHEN -2 THEN 98 ELSE member_key END::INT AS sort_order,
       in_series, staff_min, staff_max
FROM members
