-- Successful finished runs per request format: count, mean and longest duration.
WITH r AS (
  SELECT DISTINCT request_id,
         CASE WHEN lower(file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
              THEN lower(file_type) ELSE 'invalid' END AS format
  FROM transfer_requests
), d AS (
  SELECT r.format, (epoch_us(ended_at) - epoch_us(started_at)) / 1000000.0 AS seconds
  FROM transfer_runs JOIN r USING (request_id)
  WHERE upper(status) = 'SUCCEEDED' AND ended_at IS NOT NULL
)
SELECT format, CAST(count(*) AS BIGINT) AS runs, CAST(avg(seconds) AS DOUBLE) AS mean_seconds,
       CAST(max(seconds) AS DOUBLE) AS max_seconds
FROM d GROUP BY 1
