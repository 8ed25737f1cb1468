-- Every copy is tested against every file, as the rules read.
WITH RECURSIVE files AS (
  SELECT bucket_name || '/' || object_key AS path, object_key, modified_at,
         regexp_matches(object_key, '(^|/)[_.]') AS hidden
  FROM objects
  QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY modified_at DESC, object_id DESC) = 1
), asked AS (
  SELECT DISTINCT request_id,
         regexp_replace(regexp_replace(write_path, '^(s3a://|/data/)', ''), '/$', '') AS location,
         regexp_replace(regexp_replace(read_path, '^(s3a://|/data/)', ''), '/$', '') AS x,
         CASE lower(file_type) WHEN 'text' THEN '.txt' WHEN 'custom' THEN '' ELSE '.' || lower(file_type) END AS ending
  FROM transfer_requests
  WHERE lower(file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
), copies AS (
  SELECT a.*, run_id, started_at, regexp_replace(x, '/[^/]*\*[^/]*$', '') AS read_loc
  FROM asked a JOIN transfer_runs USING (request_id) WHERE upper(status) = 'SUCCEEDED'
  QUALIFY row_number() OVER (PARTITION BY location ORDER BY started_at DESC, run_id DESC) = 1
), newer AS (
  SELECT location FROM copies c JOIN files f ON f.modified_at > c.started_at AND (
       f.path = x OR f.path = x || ending
    OR (NOT hidden AND suffix(object_key, ending) AND (
          x = regexp_replace(f.path, '/[^/]*$', '')
          OR (contains(x, '*') AND regexp_full_match(f.path, replace(regexp_escape(x), '\*', '[^/]*'))))))
  UNION
  SELECT c.location FROM copies c JOIN copies o ON o.location = c.read_loc
  WHERE o.location <> c.location AND o.started_at > c.started_at
), chain AS (
  SELECT location, 0 AS hops FROM newer
  UNION ALL
  SELECT c.location, hops + 1 FROM chain JOIN copies c ON c.read_loc = chain.location
  WHERE c.location NOT IN (SELECT location FROM newer)
    AND c.location <> chain.location
)
SELECT location, request_id, run_id, hops FROM chain JOIN copies USING (location)
