-- The latest quarter's territories, ranked by size.
-- uses: tech_employment_growth, geography_members
SELECT territory_code, ref_year || 'T' || ref_quarter AS period_label, abbreviation, macro_region,
       persons_k, moving_avg, growth_pct,
       if(persons_k IS NULL, NULL, rank() OVER (ORDER BY persons_k DESC NULLS LAST))::INT AS size_rank
FROM tech_employment_growth
JOIN geography_members ON geo_level = 'territory' AND geo_code = territory_code
WHERE ref_year * 10 + ref_quarter = (SELECT max(ref_year * 10 + ref_quarter) FROM tech_employment_growth)
