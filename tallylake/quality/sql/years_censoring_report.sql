-- Experience answers split five ways.
-- uses: judged_sheets
WITH kinds AS (
    SELECT vintage, CASE WHEN years_code = 'Under 1 year' THEN 'low'
                         WHEN years_code = 'Over 50 years' THEN 'high'
                         WHEN whole_years > 50 THEN 'capped'
                         WHEN whole_years >= 0 THEN 'in range'
                         WHEN trim(years_code, ' ') NOT IN ('', 'NA') THEN 'lost' END AS kind
    FROM judged_sheets
)
SELECT vintage, count(kind) AS filled, count(*) FILTER (kind = 'low') AS low_label,
       count(*) FILTER (kind = 'high') AS high_label, count(*) FILTER (kind = 'in range') AS in_range,
       count(*) FILTER (kind = 'capped') AS capped, count(*) FILTER (kind = 'lost') AS lost,
       lost = 0 AS passed
FROM kinds
GROUP BY vintage
