-- Each text without the lines of any window of three non-blank lines that occurred before.
WITH lines AS (
    SELECT doc_id, generate_subscripts(parts, 1) AS n, unnest(parts) AS line
    FROM (SELECT doc_id, string_split(text, chr(10)) AS parts FROM documents WHERE text <> '')
),
windows AS (
    SELECT doc_id, n AS first_line, max(n) OVER three AS last_line, list(bare) OVER three AS content
    FROM (SELECT *, trim(line, ' ' || chr(9) || chr(11) || chr(12) || chr(13)) AS bare FROM lines)
    WHERE bare <> ''
    WINDOW three AS (PARTITION BY doc_id ORDER BY n ROWS BETWEEN CURRENT ROW AND 2 FOLLOWING)
),
later AS (
    SELECT * FROM windows WHERE len(content) = 3
    QUALIFY row_number() OVER (PARTITION BY content ORDER BY doc_id, first_line) > 1
),
covered AS (SELECT DISTINCT doc_id, unnest(range(first_line, last_line + 1)) AS n, true AS goes FROM later),
rebuilt AS (
    SELECT doc_id, count(*) AS n_lines, count(goes) AS n_lines_removed,
           coalesce(string_agg(line, chr(10) ORDER BY n) FILTER (goes IS NULL), '') AS kept
    FROM lines LEFT JOIN covered USING (doc_id, n)
    GROUP BY doc_id
)
SELECT doc_id, coalesce(kept, text) AS text, coalesce(n_lines, 0) AS n_lines,
       coalesce(n_lines_removed, 0) AS n_lines_removed
FROM documents LEFT JOIN rebuilt USING (doc_id)
