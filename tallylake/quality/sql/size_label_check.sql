-- Size labels, their bands and their apostrophes.
-- uses: silver_respondents
SELECT s.vintage, count(DISTINCT size_source) AS labels, if(s.vintage = 2025, 9, 10) AS expected_labels,
       count(size_source) - count(size_band) AS unmapped,
       count(*) FILTER (org_size LIKE '%’%') AS raw_curly,
       count(*) FILTER (size_band = 9) AS unsure,
       count(*) FILTER (size_source LIKE '%’%') AS curly_left,
       count(DISTINCT size_source) = expected_labels AND raw_curly = unsure
           AND unmapped = 0 AND curly_left = 0 AS passed
FROM silver_respondents s
JOIN judged_sheets j ON j.vintage = s.vintage AND j.id = s.response_id AND reason IS NULL
GROUP BY s.vintage
