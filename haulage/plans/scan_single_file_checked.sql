-- Folder or file outcome and completed path for each valid request with a local read path.
WITH r AS (
  SELECT request_id, read_path AS p, lower(file_type) AS fmt,
         CASE WHEN lower(file_type) = 'text' THEN 'txt' ELSE lower(file_type) END AS ext
  FROM (SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) AS rn
        FROM transfer_requests) WHERE rn = 1
    AND lower(file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
    AND starts_with(read_path, '/data/')
), files AS (
  SELECT DISTINCT '/data/' || bucket_name || '/' || object_key AS path FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
                                 ORDER BY modified_at DESC, object_id DESC) AS rn
    FROM objects) WHERE rn = 1
), folders AS (
  SELECT DISTINCT array_to_string(s[1:n], '/') AS folder FROM (
    SELECT string_split(path, '/') AS s FROM files) t,
    range(2, len(s)) AS g(n)
), j AS (
  SELECT r.*,
    (CASE WHEN ends_with(p, '/') THEN p[:-2] ELSE p END) IN (SELECT folder FROM folders) AS is_folder,
    p IN (SELECT path FROM files) AS is_file,
    (p || '.' || ext) IN (SELECT path FROM files) AS ext_is_file,
    CASE WHEN ends_with(p, '/') THEN p ELSE p || '/' END AS g
  FROM r
)
SELECT request_id,
  CASE WHEN is_folder THEN 'folder'
       WHEN fmt = 'custom' AND is_file THEN 'file'
       WHEN fmt = 'custom' THEN 'not_found'
       WHEN ext_is_file THEN 'file'
       WHEN is_file AND contains(p, ext) THEN 'file'
       WHEN is_file THEN 'wrong_extension'
       ELSE 'not_found' END AS outcome,
  CASE WHEN is_folder AND fmt = 'custom' THEN g || '*'
       WHEN is_folder THEN g || '*.' || ext
       WHEN fmt = 'custom' AND is_file THEN p
       WHEN fmt = 'custom' THEN NULL
       WHEN ext_is_file THEN p || '.' || ext
       WHEN is_file AND contains(p, ext) THEN p END AS resolved
FROM j
