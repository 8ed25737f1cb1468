-- Current object, upload count and previous upload time per bucket and key.
WITH v AS (
  SELECT DISTINCT object_id, bucket_name, object_key, modified_at, etag FROM objects
), r AS (
  SELECT *,
         row_number() OVER (PARTITION BY bucket_name, object_key
                            ORDER BY modified_at DESC, object_id DESC) AS rn,
         count(*) OVER (PARTITION BY bucket_name, object_key) AS versions
  FROM v
), prev AS (
  SELECT bucket_name, object_key, max(modified_at) AS previous_modified_at
  FROM r WHERE rn > 1 GROUP BY 1, 2
)
SELECT r.bucket_name, r.object_key, r.object_id, r.modified_at, r.etag,
       CAST(r.versions AS BIGINT) AS versions, prev.previous_modified_at
FROM r LEFT JOIN prev USING (bucket_name, object_key)
WHERE r.rn = 1
