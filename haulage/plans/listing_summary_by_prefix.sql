-- Current objects per bucket and two-segment key prefix.
WITH cur AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY bucket_name, object_key
                                 ORDER BY modified_at DESC, object_id DESC) AS rn
    FROM objects) WHERE rn = 1
)
SELECT bucket_name,
       CASE WHEN len(string_split(object_key, '/')) >= 2
            THEN array_to_string(string_split(object_key, '/')[1:2], '/')
            ELSE object_key END AS prefix,
       CAST(count(*) AS BIGINT) AS objects,
       CAST(sum(size_bytes) AS BIGINT) AS bytes,
       CAST(count(*) FILTER (WHERE len(list_filter(string_split(object_key, '/'),
            lambda s: starts_with(s, '_') OR starts_with(s, '.'))) > 0) AS BIGINT) AS hidden,
       CAST(count(*) FILTER (WHERE string_split(object_key, '/')[-1] = '_SUCCESS') AS BIGINT) AS markers,
       max(modified_at) AS last_modified
FROM cur GROUP BY 1, 2
