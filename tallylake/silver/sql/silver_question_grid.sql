-- Every question name against every vintage.
WITH grid AS (
    SELECT unnest([2022, 2023, 2024, 2025]) AS vintage, qname
    FROM (SELECT DISTINCT qname FROM survey_questions WHERE qname IS NOT NULL)
)
SELECT vintage, qname, min(q.question) AS question, min(qtype) AS qtype,
       count(q.question) > 0 AS asked
FROM grid LEFT JOIN survey_questions q USING (vintage, qname)
GROUP BY vintage, qname
