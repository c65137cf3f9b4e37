-- Each respondent's distinct roles, with weights that sum to 1.
-- uses: judged_sheets
WITH listed AS (
    SELECT vintage, id,
           [trim(piece, ' ') FOR piece IN string_split(translate(dev_type, '‘’', ''''''), ';')
            IF trim(piece, ' ') <> ''] AS given
    FROM judged_sheets
    WHERE reason IS NULL AND trim(dev_type, ' ') NOT IN ('', 'NA')
)
SELECT vintage, id AS response_id, dev_role, min(place)::INT AS item_no,
       1 / count(*) OVER (PARTITION BY vintage, id) AS weight
FROM (SELECT vintage, id, unnest(given) AS dev_role, generate_subscripts(given, 1) AS place FROM listed)
GROUP BY vintage, id, dev_role
