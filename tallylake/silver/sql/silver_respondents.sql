-- The sheets that aren't rejected, typed and harmonised.
-- uses: judged_sheets
WITH cleaned AS (
    SELECT vintage, id, remote_work, arrangement, whole_years, pay, score,
           if(trim(COLUMNS('^(main_branch|employment|country|org_size|dev_type|years_code)$'), ' ')
                  IN ('', 'NA'),
              NULL,
              translate(COLUMNS('^(main_branch|employment|country|org_size|dev_type|years_code)$'),
                        '‘’', '''''')) AS "\0"
    FROM judged_sheets
    WHERE reason IS NULL
),
itemised AS (
    SELECT *, [trim(tie, ' ') FOR tie IN string_split(coalesce(employment, ''), ';')] AS jobs
    FROM cleaned
)
SELECT vintage, id AS response_id,
       main_branch = 'Professional developer' AS professional,
       len([job FOR job IN jobs IF job = 'Employed' OR job LIKE 'Employed,%']) > 0 AS employee,
       list_contains(jobs, 'Self-employed') AS self_employed,
       employee OR self_employed AS working,
       remote_work AS arrangement_source,
       arrangement,
       arrangement NOT IN ('Flexible', 'Not informed') AS comparable,
       trim(country, ' ') AS country,
       org_size AS size_source,
       CASE WHEN org_size = 'Solo' THEN 1
            WHEN org_size IN ('2-9 staff', '10-19 staff', 'Under 20 staff') THEN 2
            WHEN org_size = '20-99 staff' THEN 3
            WHEN org_size = '100-499 staff' THEN 4
            WHEN org_size = '500-999 staff' THEN 5
            WHEN org_size = '1,000-4,999 staff' THEN 6
            WHEN org_size = '5,000-9,999 staff' THEN 7
            WHEN org_size = '10,000+ staff' THEN 8
            WHEN org_size = 'Can''t say' THEN 9 END AS size_band,
       trim(string_split(dev_type, ';')[1], ' ') AS dev_role,
       CASE WHEN years_code = 'Under 1 year' THEN 0
            WHEN years_code = 'Over 50 years' OR whole_years > 50 THEN 50
            WHEN whole_years >= 0 THEN whole_years END::INT AS years_coding,
       CASE WHEN years_coding <= 2 THEN '0-2'
            WHEN years_coding <= 5 THEN '3-5'
            WHEN years_coding <= 10 THEN '6-10'
            WHEN years_coding <= 20 THEN '11-20'
            WHEN years_coding > 20 THEN '21+' END AS experience_band,
       pay,
       coalesce(pay < 1000 OR pay > 1000000, false) AS pay_outlier,
       CASE WHEN score BETWEEN 0 AND 10 THEN score END AS satisfaction
FROM itemised
