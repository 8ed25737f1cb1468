-- Rows, nulls and distinct non-null values of every catalog column.
SELECT 'object_id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE object_id IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT object_id) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'id' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE id IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT id) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'cat' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cat IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT cat) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'name' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE name IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT name) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'author' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE author IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT author) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'series_t' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE series_t IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT series_t) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'sequence_i' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE sequence_i IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT sequence_i) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'genre_s' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE genre_s IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT genre_s) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'in_stock' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE in_stock IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT in_stock) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'price' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE price IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT price) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'list_price' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE list_price IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT list_price) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'pages_i' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE pages_i IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT pages_i) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'published' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE published IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT published) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'updated_at' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE updated_at IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT updated_at) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'tags' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE tags IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT tags) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'dims' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE dims IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT dims) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'attrs' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE attrs IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT list_sort(map_entries(attrs))) AS BIGINT) AS distinct_values
FROM catalog_records
UNION ALL
SELECT 'cover' AS column_name, CAST(count(*) AS BIGINT) AS rows,
       CAST(count(*) FILTER (WHERE cover IS NULL) AS BIGINT) AS nulls,
       CAST(count(DISTINCT cover) AS BIGINT) AS distinct_values
FROM catalog_records
