-- Every data record as a cell with its codes, amount, sign and status.
-- uses: stat_figures, stat_header_roles
WITH cells AS (
    SELECT dataset, extract_id, record_no, fetched_at, nc, usable,
           if(usable, [d1c, d2c, d3c, d4c][territory_slot], NULL) AS territory_code,
           if(usable, [d1n, d2n, d3n, d4n][territory_slot], NULL) AS territory_name,
           if(usable, [d1c, d2c, d3c, d4c][variable_slot], NULL) AS variable_code,
           if(usable, [d1c, d2c, d3c, d4c][period_slot], NULL) AS period_code,
           if(usable, [d1c, d2c, d3c, d4c][category_slot], NULL) AS category_code,
           if(usable, [d1n, d2n, d3n, d4n][category_slot], NULL) AS category_name,
           if(cell = '-', 0, figure) AS amount,
           CASE WHEN cell IN ('-', '..', '...', 'x', 'X') THEN lower(cell)
                WHEN figure IS NULL THEN 'other' END AS cell_sign
    FROM stat_figures JOIN stat_header_roles USING (dataset, extract_id)
    WHERE record_no > 0
),
judged AS (
    SELECT *, CASE
        WHEN NOT usable THEN 'no_header'
        WHEN territory_code || variable_code || period_code || category_code || nc IS NULL
          OR nc <> if(territory_code = '1', '1', '3')
          OR NOT if(dataset = 'telework',
                    variable_code IN ('4090', '4091', '12965', '12966') AND period_code = '2022',
                    variable_code = '4090' AND regexp_full_match(period_code, '[0-9]{4}0[1-4]')
                        AND territory_code <> '1') THEN 'bad_code'
        WHEN cell_sign = 'other' THEN 'unknown_sign'
        WHEN amount < 0 OR (amount > 100 AND variable_code = '12965') THEN 'out_of_range'
    END AS fault
    FROM cells
)
SELECT * EXCLUDE (fetched_at, nc, usable, fault),
       coalesce(fault, if(row_number() OVER newest_first = 1, 'current', 'superseded')) AS status
FROM judged
WINDOW newest_first AS (
    PARTITION BY dataset, fault, territory_code, variable_code, period_code, category_code
    ORDER BY fetched_at DESC, extract_id DESC, record_no DESC
)
