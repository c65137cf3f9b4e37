-- The separators and the form of currency answers.
WITH answers AS (
    SELECT vintage, if(trim(currency, ' ') IN ('', 'NA'), NULL, currency) AS answer,
           NOT regexp_matches(answer, '^[A-Z]{3}[ \t]') OR regexp_matches(answer, '[\r\n]') AS is_odd
    FROM survey_responses
)
SELECT vintage, count(answer) AS filled, count(*) FILTER (contains(answer, chr(9))) AS with_tab,
       100 * with_tab / nullif(filled, 0) AS pct_tab, count(*) FILTER (is_odd) AS nonconforming,
       coalesce(list_sort(list(DISTINCT answer) FILTER (is_odd))[1:5], []) AS examples
FROM answers
GROUP BY vintage
