-- The connected components of the documents whose 4-word shingles have a similarity of 0.85 or more.
-- uses: lowered_texts
WITH RECURSIVE worded AS (
    SELECT id, regexp_extract_all(text, '[^\x20\x09-\x0D]+') AS words FROM lowered_texts WHERE NOT is_item
),
sets AS (
    SELECT id, list_distinct([
               array_to_string(words[n:n + 3], ' ')
               FOR n IN range(1, greatest(len(words) - 3, least(len(words), 1)) + 1)
           ]) AS shingles
    FROM worded
),
members AS (SELECT id, len(shingles) AS size, unnest(shingles) AS shingle FROM sets),
links AS (
    SELECT a.id AS one, b.id AS other
    FROM members a JOIN members b ON a.shingle = b.shingle AND a.id <> b.id
    GROUP BY a.id, b.id, a.size, b.size
    HAVING 100 * count(*) >= 85 * (a.size + b.size - count(*))
),
reached(id, other) AS (
    SELECT id, id FROM sets
    UNION
    SELECT reached.id, links.other FROM reached JOIN links ON links.one = reached.other
)
SELECT id AS doc_id, len(shingles) AS n_shingles, component_id
FROM sets JOIN (SELECT id, min(other) AS component_id FROM reached GROUP BY id) USING (id)
