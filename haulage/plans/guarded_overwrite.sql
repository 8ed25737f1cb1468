-- Whether each valid request may replace its destination.
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) AS rn
    FROM transfer_requests) WHERE rn = 1
    AND lower(file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
), p AS (
  SELECT request_id,
         CASE WHEN ends_with(write_path, '/') THEN write_path[:-2] ELSE write_path END AS w,
         CASE WHEN ends_with(read_path, '/') THEN read_path[:-2] ELSE read_path END AS s0
  FROM r
), p2 AS (
  SELECT request_id, w,
         CASE WHEN contains(string_split(s0, '/')[-1], '*')
              THEN s0[:length(s0) - length(string_split(s0, '/')[-1]) - 1] ELSE s0 END AS s
  FROM p
), loc AS (
  SELECT request_id,
    CASE WHEN starts_with(w, 's3a://') OR starts_with(w, '/data/') THEN split_part(w[7:], '/', 1) END AS wb,
    CASE WHEN starts_with(w, 's3a://') OR starts_with(w, '/data/')
         THEN CASE WHEN contains(w[7:], '/') THEN w[7 + strpos(w[7:], '/'):] ELSE '' END
         ELSE w END AS wk,
    CASE WHEN starts_with(s, 's3a://') OR starts_with(s, '/data/') THEN split_part(s[7:], '/', 1) END AS sb,
    CASE WHEN starts_with(s, 's3a://') OR starts_with(s, '/data/')
         THEN CASE WHEN contains(s[7:], '/') THEN s[7 + strpos(s[7:], '/'):] ELSE '' END
         ELSE s END AS sk
  FROM p2
), cur AS (
  SELECT DISTINCT bucket_name, object_key FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
                                 ORDER BY modified_at DESC, object_id DESC) AS rn
    FROM objects) WHERE rn = 1
)
SELECT loc.request_id,
  CASE WHEN EXISTS (SELECT 1 FROM cur WHERE cur.bucket_name = loc.wb AND cur.object_key = loc.wk)
         THEN 'refuse_file'
       WHEN (wb IS NOT DISTINCT FROM sb) AND (wk = sk OR (wb IS NOT NULL AND wk = '')
             OR starts_with(sk, wk || '/'))
         THEN 'refuse_overlap'
       ELSE 'replace' END AS decision
FROM loc
