-- The groups against their total, and the subgroup against its parent.
-- uses: silver_occupation
SELECT territory_code, period_code,
       max(persons_k) FILTER (activity_code = '47946') AS total_k,
       sum(persons_k) FILTER (activity_code NOT IN ('47946', '60031')) AS groups_k,
       count(persons_k) FILTER (activity_code NOT IN ('47946', '60031')) AS groups_counted,
       abs(groups_k - total_k) AS deviation,
       max(persons_k) FILTER (activity_code = '60031')
           > max(persons_k) FILTER (activity_code = '47948') AS subgroup_exceeds,
       coalesce(deviation <= 5.5, true) AND coalesce(NOT subgroup_exceeds, true) AS passed
FROM silver_occupation
GROUP BY territory_code, period_code
