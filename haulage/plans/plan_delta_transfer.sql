-- Every chunk as its whole text.
WITH uploads AS (
  SELECT DISTINCT object_id, modified_at FROM objects
), lines AS (
  SELECT DISTINCT object_id, line_no, line, eol FROM file_lines
), numbered AS (
  SELECT object_id, line_no, line || eol AS content,
         count(*) FILTER (starts_with(sha256(line), '0'))
           OVER (PARTITION BY object_id ORDER BY line_no ROWS BETWEEN UNBOUNDED PRECEDING AND 1 PRECEDING) AS chunk
  FROM lines
), chunks AS (
  SELECT object_id, chunk, string_agg(content, '' ORDER BY line_no) AS content
  FROM numbered GROUP BY object_id, chunk HAVING sum(strlen(content)) > 0
), firsts AS (
  SELECT content, arg_min(object_id, (modified_at, object_id)) AS object_id
  FROM chunks JOIN uploads USING (object_id) GROUP BY content
), totals AS (
  SELECT object_id, count(*) AS chunks, sum(strlen(content)) AS total_bytes FROM chunks GROUP BY object_id
), news AS (
  SELECT object_id, sum(strlen(content)) AS new_bytes FROM firsts GROUP BY object_id
)
SELECT u.object_id, coalesce(chunks, 0)::BIGINT AS chunks, coalesce(total_bytes, 0)::BIGINT AS total_bytes,
       coalesce(new_bytes, 0)::BIGINT AS new_bytes
FROM uploads u LEFT JOIN totals USING (object_id) LEFT JOIN news USING (object_id)
WHERE u.object_id IN (SELECT object_id FROM file_lines)
