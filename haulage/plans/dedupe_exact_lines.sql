-- Distinct trimmed catalog JSON lines with copy counts and first position.
WITH k AS (
  SELECT DISTINCT object_id FROM objects
  WHERE ends_with(object_key, '.json') AND split_part(object_key, '/', 2) = 'catalog'
), l AS (
  SELECT DISTINCT object_id, line_no, line FROM file_lines
  WHERE object_id IN (SELECT object_id FROM k)
), t AS (
  SELECT regexp_replace(line, '^\s+|\s+$', '', 'g') AS line, object_id, line_no FROM l
), r AS (
  SELECT *, row_number() OVER (PARTITION BY line ORDER BY object_id, line_no) AS rn,
         count(*) OVER (PARTITION BY line) AS copies
  FROM t WHERE line <> ''
)
SELECT line, CAST(copies AS BIGINT) AS copies, object_id AS first_object_id,
       line_no AS first_line_no
FROM r WHERE rn = 1
