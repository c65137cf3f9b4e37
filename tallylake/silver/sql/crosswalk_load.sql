-- The valid rules per vintage and label, where they agree.
SELECT vintage::INT AS vintage, nullif(source_label, '') AS source_label,
       min(arrangement) AS arrangement, bool_and(lower(in_series) = 'true') AS in_series
FROM arrangement_crosswalk c
JOIN range(2022, 2026) years(vintage) ON vintage_text IN (vintage::VARCHAR, 'all')
WHERE c.in_series IS NOT NULL
  AND c.arrangement IN ('Remote', 'Hybrid', 'Onsite', 'Flexible', 'Not informed')
GROUP BY 1, 2
HAVING count(DISTINCT c.arrangement) = 1
