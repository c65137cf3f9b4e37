-- Every record with its trimmed value and the number that it holds, commas read as points.
-- uses: stat_records
SELECT *, trim(v, ' ') AS cell, replace(cell, ',', '.') AS pointed,
       CASE WHEN regexp_full_match(pointed, '[+-]?([0-9]+\.?[0-9]*|\.[0-9]+)([eE][+-]?[0-9]+)?')
             AND isfinite(try_cast(pointed AS DOUBLE))
            THEN if(try_cast(pointed AS DOUBLE) = 0, 0, try_cast(pointed AS DOUBLE)) END AS figure
FROM stat_records
