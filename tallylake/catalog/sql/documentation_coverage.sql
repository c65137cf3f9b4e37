-- Missing and incomplete comments per table or view.
WITH listed AS (
    SELECT *, nullif(trim(field_comment, ' '), '') AS remark
    FROM catalog_columns
    WHERE layer IN ('bronze', 'silver', 'gold')
)
SELECT workspace_id, layer, object_name,
       count(nullif(trim(object_comment, ' '), '')) > 0 AS has_comment,
       count(*) AS column_count, count(*) - count(remark) AS uncommented,
       count(*) FILTER (remark NOT LIKE '%Domain:%') AS no_domain,
       count(*) FILTER (remark NOT LIKE '%Lineage:%') AS no_lineage,
       has_comment AND uncommented = 0 AND no_domain = 0 AND no_lineage = 0 AS passed
FROM listed
GROUP BY workspace_id, layer, object_name
