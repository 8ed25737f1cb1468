-- Rows whose count differs between the landing and archive copies of the catalog files.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
                                 ORDER BY modified_at DESC, object_id DESC) AS rn
    FROM objects) WHERE rn = 1
    AND (ends_with(object_key, '.parquet') OR ends_with(object_key, '.orc') OR ends_with(object_key, '.avro'))
), u AS (
  SELECT c.* EXCLUDE (object_id), 1 AS s_, 0 AS t_ FROM catalog_records c
  WHERE object_id IN (SELECT object_id FROM cur WHERE bucket_name = 'landing')
  UNION ALL
  SELECT c.* EXCLUDE (object_id), 0 AS s_, 1 AS t_ FROM catalog_records c
  WHERE object_id IN (SELECT object_id FROM cur WHERE bucket_name = 'archive')
), g AS (
  SELECT id, cat, name, author, series_t, sequence_i, genre_s, in_stock, price, list_price,
         pages_i, published, updated_at, tags, dims, attrs, cover, sum(s_) AS s, sum(t_) AS t
  FROM u GROUP BY ALL
)
SELECT CASE WHEN s > t THEN 'missing' ELSE 'extra' END AS side, CAST(abs(s - t) AS BIGINT) AS n,
       id, cat, name, author, series_t, sequence_i, genre_s, in_stock, price, list_price,
       pages_i, published, updated_at, tags, dims, attrs, cover
FROM g WHERE s <> t
