-- The current employment cells.
-- uses: stat_cell_parse
SELECT territory_code, period_code, category_code AS activity_code,
       territory_name, category_name AS activity_name,
       try_cast(period_code[1:4] AS INT) AS ref_year, try_cast(period_code[5:6] AS INT) AS ref_quarter,
       category_code = '56624' AS tech_proxy, amount AS persons_k, cell_sign AS persons_k_sign
FROM stat_cell_parse
WHERE dataset = 'occupation' AND status = 'current'
