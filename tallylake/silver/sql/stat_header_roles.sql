-- The slot of each role, from the labels of record 0.
-- uses: stat_records
WITH slot_labels AS (
    SELECT dataset, extract_id, unnest([1, 2, 3, 4]) AS slot,
           trim(coalesce(unnest([d1n, d2n, d3n, d4n]), ''), ' ') AS slot_label
    FROM stat_records
    WHERE record_no = 0
),
slot_roles AS (
    SELECT *, CASE WHEN slot_label = 'Variable' THEN 'variable'
                   WHEN regexp_matches(slot_label, '^(Year|Quarter)') THEN 'period'
                   WHEN regexp_matches(slot_label, 'Territory|^Nation') THEN 'territory'
                   ELSE 'category' END AS slot_role
    FROM slot_labels
)
SELECT dataset, extract_id,
       max(slot) FILTER (slot_role = 'territory') AS territory_slot,
       max(slot) FILTER (slot_role = 'variable') AS variable_slot,
       max(slot) FILTER (slot_role = 'period') AS period_slot,
       min(slot) FILTER (slot_role = 'category') AS category_slot,
       count(DISTINCT slot_role) = 4 AS usable
FROM (SELECT DISTINCT dataset, extract_id FROM stat_records)
LEFT JOIN slot_roles USING (dataset, extract_id)
GROUP BY dataset, extract_id
