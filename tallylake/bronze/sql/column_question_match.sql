-- The question behind each delivered column, by trying every question of the vintage.
-- uses: delivered_columns
WITH best AS (
    SELECT c.vintage, column_name, arg_max(q.qname, length(q.qname)) AS qname
    FROM delivered_columns c
    LEFT JOIN survey_questions q
      ON q.vintage = c.vintage
     AND column_name NOT IN ('response_id', 'converted_comp_yearly')
     AND (q.qname = column_name OR (length(q.qname) > 2 AND starts_with(column_name, q.qname)))
    GROUP BY ALL
),
wordings AS (
    SELECT vintage, qname, regexp_replace(min(question), '<[^>]+>', ' ', 'g') AS untagged
    FROM survey_questions
    GROUP BY ALL
)
SELECT vintage, column_name,
       CASE WHEN column_name IN ('response_id', 'converted_comp_yearly') THEN 'publisher'
            WHEN qname = column_name THEN 'exact'
            WHEN qname IS NOT NULL THEN 'item'
            ELSE 'none' END AS relation,
       qname,
       left(trim(regexp_replace(untagged, '[ \t\n\v\f\r]+', ' ', 'g'), ' '), 600) AS wording
FROM best LEFT JOIN wordings USING (vintage, qname)
