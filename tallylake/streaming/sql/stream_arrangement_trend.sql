-- What the stream must end with: the workers' shares over all sheets.
-- uses: arrangement_trend
SELECT * EXCLUDE (base, pct_informed) FROM arrangement_trend WHERE base = 'working'
