-- Each target's share with Flexible counted out and in.
-- uses: informed_by_base
SELECT vintage, base, target,
       count(*) FILTER (arrangement = target
                        OR (target = 'Non-onsite' AND arrangement IN ('Remote', 'Hybrid'))) AS respondents,
       count(*) FILTER (arrangement = 'Flexible') AS flexible,
       count(*) AS n_informed,
       100 * respondents / nullif(n_informed - flexible, 0) AS pct_comparable,
       100 * respondents / n_informed AS bound_low,
       100 * (respondents + flexible) / n_informed AS bound_high
FROM (SELECT *, unnest(['Remote', 'Hybrid', 'Non-onsite']) AS target FROM informed_by_base)
GROUP BY vintage, base, target
