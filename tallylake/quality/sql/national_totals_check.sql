-- Published against loaded national figures.
-- uses: silver_telework
SELECT category_code, p.persons_k AS published_k, t.persons_k AS loaded_k,
       loaded_k - published_k AS difference, coalesce(difference BETWEEN -0.5 AND 0.5, false) AS passed
FROM published_totals p
LEFT JOIN silver_telework t ON geo_level = 'country' AND mode_code = category_code
