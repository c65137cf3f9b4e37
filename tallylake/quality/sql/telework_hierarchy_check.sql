-- The containment and the overlap of the modes in each place.
-- uses: silver_telework
SELECT territory_code, geo_level,
       max(persons_k) FILTER (mode_code = '59803') AS everyone_k,
       max(persons_k) FILTER (mode_code = '59804') AS remote_k,
       max(persons_k) FILTER (mode_code = '59805') AS telework_k,
       (telework_k <= remote_k)::INT + (remote_k <= everyone_k)::INT = 2 AS order_ok,
       max(persons_k) FILTER (mode_code = '59806')
           + max(persons_k) FILTER (mode_code = '59807' AND available)
           - max(persons_k) FILTER (mode_code = '59808' AND available) - telework_k AS identity_gap,
       coalesce(order_ok, true) AND coalesce(abs(identity_gap) <= 2, true) AS passed
FROM silver_telework
GROUP BY territory_code, geo_level
