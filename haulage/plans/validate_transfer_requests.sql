-- Normalised format, target, flags and the first rejection reason per request.
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) AS rn
    FROM transfer_requests) WHERE rn = 1
), f AS (
  SELECT request_id,
         CASE WHEN lower(file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
              THEN lower(file_type) END AS format,
         CASE WHEN coalesce(contains(write_path, 's3a://'), false) THEN 'store' ELSE 'local' END AS target,
         coalesce(lower(arg4) IN ('true', 'false'), false) AS t4,
         coalesce(lower(arg5) IN ('true', 'false'), false) AS t5,
         lower(arg4) = 'true' AS v4, lower(arg5) = 'true' AS v5,
         coalesce(arg4 = 'CreateBucket', false) AS c4, coalesce(arg5 = 'CreateBucket', false) AS c5,
         arg5 IS NULL AS no5,
         regexp_extract(write_path, 's3a://([^/]*)', 1) AS bucket
  FROM r
), g AS (
  SELECT *,
    CASE WHEN target = 'local' OR no5 THEN (CASE WHEN t4 THEN v4 ELSE true END)
         WHEN t4 AND c5 THEN v4
         WHEN t5 AND c4 THEN v5
         ELSE true END AS multiline,
    CASE WHEN target = 'local' THEN false
         WHEN no5 THEN c4
         ELSE (t4 AND c5) OR (t5 AND c4) END AS create_bucket
  FROM f
)
SELECT request_id, format, target, multiline, create_bucket,
       CASE WHEN format IS NULL THEN 'bad_format'
            WHEN target = 'local' AND NOT no5 THEN 'too_many_args'
            WHEN target = 'store' AND bucket NOT IN (SELECT bucket_name FROM buckets)
                 AND NOT create_bucket THEN 'missing_bucket' END AS reason
FROM g
