-- Current objects and bytes per bucket, area, extension and declared content type.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
                                 ORDER BY modified_at DESC, object_id DESC) AS rn
    FROM objects) WHERE rn = 1
), n AS (
  SELECT *, string_split(object_key, '/')[-1] AS name,
         CASE WHEN len(string_split(object_key, '/')) >= 2 THEN string_split(object_key, '/')[2] END AS area
  FROM cur
)
SELECT bucket_name, area,
       CASE WHEN strpos(name, '.') > 1 THEN lower(name[strpos(name, '.') + 1:]) ELSE '' END AS extension,
       coalesce(content_type, '(none)') AS content_type,
       CAST(count(*) AS BIGINT) AS objects, CAST(sum(size_bytes) AS BIGINT) AS bytes
FROM n GROUP BY ALL
