-- Current non-empty objects sharing etag (any case) and size under two or more names.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
                                 ORDER BY modified_at DESC, object_id DESC) AS rn
    FROM objects) WHERE rn = 1
), c AS (
  SELECT lower(etag) AS etag, size_bytes, bucket_name, object_key, object_id
  FROM cur WHERE size_bytes > 0
), g AS (
  SELECT etag, size_bytes, count(*) AS group_size FROM c GROUP BY 1, 2 HAVING count(*) >= 2
)
SELECT c.etag, c.size_bytes, c.bucket_name, c.object_key, c.object_id,
       CAST(g.group_size AS BIGINT) AS group_size
FROM c JOIN g USING (etag, size_bytes)
