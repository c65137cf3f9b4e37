-- Each delivery's rule violations, and the last accepted delivery of each vintage.
-- uses: judged_sheets
WITH counted AS (
    SELECT vintage, batch_id, max(ingested_at) AS arrived,
           count(*) AS row_count,
           count(*) FILTER (id IS NULL) AS null_ids,
           count(*) FILTER (vintage NOT BETWEEN 2022 AND 2025) AS bad_vintage,
           count(*) FILTER (pay < 0) AS bad_pay,
           count(*) FILTER (score < 0 OR score > 10) AS bad_satisfaction,
           count(DISTINCT id) FILTER (copies > 1) AS repeated_keys,
           null_ids + bad_vintage + bad_pay + bad_satisfaction + repeated_keys = 0 AS accepted
    FROM (SELECT *, count(*) OVER (PARTITION BY vintage, batch_id, id) AS copies FROM judged_sheets)
    GROUP BY vintage, batch_id
)
SELECT * EXCLUDE (arrived),
       accepted AND row_number() OVER (
           PARTITION BY vintage, accepted ORDER BY arrived DESC, batch_id DESC) = 1 AS in_table
FROM counted
