-- Every pair of requests is compared; a request's wave is its longest chain of earlier conflicts.
WITH RECURSIVE valid AS (
  SELECT DISTINCT request_id, submitted_at,
         regexp_replace(regexp_replace(regexp_replace(read_path, '/[^/]*\*[^/]*$', ''), '/$', ''), '^(s3a://|/data/)', '') AS r,
         regexp_replace(regexp_replace(write_path, '/$', ''), '^(s3a://|/data/)', '') AS w
  FROM transfer_requests
  WHERE lower(file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
), kept AS (
  SELECT * FROM valid WHERE r <> w AND NOT starts_with(r, w || '/')
), conflicts AS (
  SELECT b.request_id AS earlier, a.request_id AS later
  FROM kept a JOIN kept b ON (b.submitted_at, b.request_id) < (a.submitted_at, a.request_id)
  WHERE starts_with(a.w || '/', b.w || '/') OR starts_with(b.w || '/', a.w || '/')
     OR starts_with(a.w || '/', b.r || '/') OR starts_with(b.r || '/', a.w || '/')
     OR starts_with(a.r || '/', b.w || '/') OR starts_with(b.w || '/', a.r || '/')
), chains AS (
  SELECT request_id, 1 AS wave FROM kept
  UNION
  SELECT later, wave + 1 FROM chains JOIN conflicts ON earlier = request_id
)
SELECT request_id, max(wave)::INTEGER AS wave FROM chains GROUP BY request_id
