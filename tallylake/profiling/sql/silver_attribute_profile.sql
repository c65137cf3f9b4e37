-- Completeness, distinct values and rule violations of every Silver column.
-- uses: silver_respondents, silver_question_grid, silver_telework, silver_occupation
WITH cells AS (
    SELECT 'silver_respondents' AS table_name, * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_respondents)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'crosswalk_load', * FROM (SELECT COLUMNS(*)::VARCHAR FROM crosswalk_load)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'silver_question_grid', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_question_grid)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'silver_telework', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_telework)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
    UNION ALL
    SELECT 'silver_occupation', * FROM (SELECT COLUMNS(*)::VARCHAR FROM silver_occupation)
        UNPIVOT INCLUDE NULLS (cell FOR column_name IN (COLUMNS(*)))
),
broken(table_name, column_name, violations) AS (
    SELECT 'silver_respondents', 'response_id', count(*) FROM silver_respondents WHERE response_id <= 0
    UNION ALL
    SELECT 'silver_respondents', 'size_source', count(size_source) - count(size_band) FROM silver_respondents
    UNION ALL
    SELECT 'silver_respondents', 'satisfaction', count(satisfaction) FROM silver_respondents
    WHERE vintage < 2024
    UNION ALL
    SELECT 'silver_question_grid', 'qname', count(*) FROM silver_question_grid WHERE contains(qname, ' ')
    UNION ALL
    SELECT 'crosswalk_load', 'in_series', count(*) FROM crosswalk_load
    WHERE in_series = (arrangement IN ('Flexible', 'Not informed'))
    UNION ALL
    SELECT 'silver_telework', 'ref_year', count(*) FROM silver_telework WHERE ref_year < 2012
    UNION ALL
    SELECT 'silver_telework', 'mode_code', count(*) FROM silver_telework
    WHERE NOT regexp_full_match(mode_code, '5980[3-8]')
    UNION ALL
    SELECT 'silver_occupation', 'ref_year', count(*) FROM silver_occupation WHERE ref_year < 2012
    UNION ALL
    SELECT 'silver_occupation', 'activity_code', count(*) FROM silver_occupation
    WHERE NOT regexp_full_match(activity_code, '[0-9]+')
)
SELECT table_name, column_name, count(*) AS row_count, count(*) - count(cell) AS null_count,
       count(DISTINCT cell) AS distinct_count, 100 * count(cell) / count(*) AS complete_pct, violations,
       100 * (count(cell) - violations) / nullif(count(cell), 0) AS consistent_pct
FROM cells LEFT JOIN broken USING (table_name, column_name)
GROUP BY table_name, column_name, violations
