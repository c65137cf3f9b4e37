-- The words of each document that lie in a window of 13 words, or a shorter whole item, of the benchmark.
-- uses: lowered_texts
WITH worded AS (
    SELECT id, is_item, regexp_extract_all(text, '[^\x00-\x2F\x3A-\x60\x7B-\x7F]+') AS words
    FROM lowered_texts
),
sized AS (SELECT *, least(len(words), 13) AS width FROM worded WHERE is_item AND len(words) > 0),
windows AS (
    SELECT id, is_item, width, start, array_to_string(words[start:start + width - 1], ' ') AS content
    FROM (
        SELECT *, unnest(range(1, len(words) - width + 2)) AS start
        FROM (
            FROM sized
            UNION ALL
            SELECT *, unnest((SELECT list(DISTINCT width) FROM sized)) FROM worded WHERE NOT is_item
        )
    )
),
hits AS (
    SELECT d.id, i.id::VARCHAR AS item, unnest(range(d.start, d.start + d.width)) AS place
    FROM windows d JOIN windows i ON d.content = i.content AND i.is_item AND NOT d.is_item
),
counted AS (
    SELECT id AS doc_id, n_words, count(DISTINCT place) AS n_hit, count(DISTINCT item) AS n_items,
           sha256(coalesce(string_agg(DISTINCT item, ',' ORDER BY item), '')) AS items_sha256
    FROM (SELECT id, len(words) AS n_words FROM worded WHERE NOT is_item) LEFT JOIN hits USING (id)
    GROUP BY id, n_words
)
SELECT *, n_hit > 0 AND 20 * n_hit >= n_words AS contaminated FROM counted
