-- Every request path is tested against every file, as the rules read.
WITH files AS (
  SELECT bucket_name, object_key, object_id, size_bytes, modified_at, bucket_name || '/' || object_key AS path
  FROM objects
  QUALIFY row_number() OVER (PARTITION BY bucket_name, object_key ORDER BY modified_at DESC, object_id DESC) = 1
), visible AS (
  SELECT * FROM files
  WHERE size_bytes > 0
    AND len(list_filter(string_split(object_key, '/'), lambda s: starts_with(s, '_') OR starts_with(s, '.'))) = 0
), reads AS (
  SELECT DISTINCT substr(q.read_path, 7) AS x, starts_with(q.read_path, '/data/') AS is_local,
         lower(q.file_type) AS format,
         CASE lower(q.file_type) WHEN 'text' THEN '.txt' WHEN 'custom' THEN '' ELSE '.' || lower(q.file_type) END AS ending,
         r.started_at
  FROM transfer_requests q JOIN transfer_runs r USING (request_id)
  WHERE upper(r.status) = 'SUCCEEDED'
    AND lower(q.file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
    AND (starts_with(q.read_path, '/data/') OR starts_with(q.read_path, 's3a://'))
), last_reads AS (
  SELECT f.object_id, max(r.started_at) AS last_success
  FROM visible f JOIN reads r ON
       r.x = f.path
    OR (r.is_local AND r.x || r.ending = f.path)
    OR (suffix(f.object_key, r.ending) AND (
          regexp_replace(r.x, '/$', '') = regexp_replace(f.path, '/[^/]*$', '')
          OR (contains(r.x, '*') AND regexp_full_match(
                f.path, replace(regexp_escape(r.x), '\*', '[^/]*')))))
  GROUP BY f.object_id
)
SELECT f.bucket_name, f.object_key, f.object_id, f.size_bytes, f.modified_at, l.last_success
FROM visible f LEFT JOIN last_reads l USING (object_id)
WHERE l.last_success IS NULL OR l.last_success <= f.modified_at
