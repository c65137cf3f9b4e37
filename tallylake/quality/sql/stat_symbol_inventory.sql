-- The values that are no number, or a negative one.
-- uses: stat_figures
SELECT dataset, v AS raw_value,
       CASE WHEN cell = '-' THEN 'true_zero' WHEN cell = '..' THEN 'not_applicable'
            WHEN cell = '...' THEN 'not_available' WHEN cell IN ('x', 'X') THEN 'suppressed'
            WHEN figure < 0 THEN 'negative' ELSE 'unknown' END AS meaning,
       count(*) AS cells, count(DISTINCT extract_id) AS extracts
FROM stat_figures
WHERE record_no > 0 AND (figure IS NULL OR figure < 0)
GROUP BY ALL
