-- Lines, blank lines and content bytes per object of the line table.
WITH l AS (SELECT DISTINCT object_id, line_no, line, eol FROM file_lines),
a AS (
  SELECT object_id, count(*) AS lines,
         count(*) FILTER (WHERE regexp_full_match(line, '[ \t]*')) AS blank_lines,
         sum(strlen(line) + strlen(eol)) AS content_bytes
  FROM l GROUP BY 1
), n AS (SELECT DISTINCT object_id, bucket_name, object_key FROM objects)
SELECT a.object_id, n.bucket_name, n.object_key, CAST(a.lines AS BIGINT) AS lines,
       CAST(a.blank_lines AS BIGINT) AS blank_lines, CAST(a.content_bytes AS BIGINT) AS content_bytes
FROM a LEFT JOIN n USING (object_id)
