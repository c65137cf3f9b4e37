-- The roles beyond each answer's first.
-- uses: answer_cells
SELECT vintage, count(pieces) AS informed, count(*) FILTER (pieces > 1) AS multi_valued,
       coalesce(sum(pieces - 1), 0)::BIGINT AS discarded, max(pieces)::INT AS max_values,
       vintage = 2022 OR multi_valued = 0 AS passed
FROM (SELECT vintage, len(string_split(answer, ';')) AS pieces
      FROM answer_cells WHERE column_name = 'dev_type')
GROUP BY vintage
