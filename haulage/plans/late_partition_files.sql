-- Current objects under a dt= folder dated before the day they were last written.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
                                 ORDER BY modified_at DESC, object_id DESC) AS rn
    FROM objects) WHERE rn = 1
), d AS (
  SELECT bucket_name, object_key, object_id, modified_at,
         TRY_CAST(regexp_extract(object_key, '(^|/)dt=([0-9]{4}-[0-9]{2}-[0-9]{2})(/|$)', 2) AS DATE) AS dt
  FROM cur
)
SELECT bucket_name, object_key, object_id, dt, modified_at,
       CAST(date_diff('day', dt, CAST(modified_at AS DATE)) AS INTEGER) AS days_late
FROM d WHERE dt IS NOT NULL AND CAST(modified_at AS DATE) > dt
