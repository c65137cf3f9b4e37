-- Each role's remote share by first role, and over all roles with the bridge's weights.
-- uses: silver_respondents, bridge_respondent_role
SELECT vintage, b.dev_role, count(*) FILTER (item_no = 1) AS n_first, count(*) AS n_any,
       sum(weight) AS n_weighted,
       100 * avg((arrangement = 'Remote')::INT) FILTER (item_no = 1) AS pct_remote_first,
       100 * sum(weight * (arrangement = 'Remote')::INT) / n_weighted AS pct_remote_weighted
FROM bridge_respondent_role b JOIN silver_respondents USING (vintage, response_id)
WHERE working AND comparable
GROUP BY vintage, b.dev_role
