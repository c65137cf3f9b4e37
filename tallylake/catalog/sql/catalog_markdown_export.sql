-- One Markdown section per table or view.
WITH numbered AS (
    SELECT *, row_number() OVER (same_object ORDER BY ordinal, column_id) AS n,
           [coalesce(nullif(trim(replace(replace(remark, '|', '\|'), chr(10), ' '), ' '), ''), '_no comment_')
            FOR remark IN [min(object_comment) OVER same_object, field_comment]] AS rendered
    FROM catalog_columns
    WHERE layer IN ('bronze', 'silver', 'gold')
    WINDOW same_object AS (PARTITION BY workspace_id, layer, object_name)
)
SELECT workspace_id, layer, object_name, count(*) AS column_count,
       concat_ws(chr(10), '### ' || layer || '.' || object_name, min(rendered[1]),
                 '| # | Column | Type | Comment |', '|---|---|---|---|',
                 string_agg(format('| {} | {} | {} | {} |', n, field_name, field_type, rendered[2]),
                            chr(10) ORDER BY n)) AS markdown
FROM numbered
GROUP BY workspace_id, layer, object_name
