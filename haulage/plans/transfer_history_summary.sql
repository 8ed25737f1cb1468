-- Requests per submission day and format, with how their latest runs ended.
WITH r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) AS rn
    FROM transfer_requests) WHERE rn = 1
), l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn
    FROM transfer_runs) WHERE rn = 1
), j AS (
  SELECT CAST(r.submitted_at AS DATE) AS day,
         CASE WHEN lower(r.file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
              THEN lower(r.file_type) ELSE 'invalid' END AS format,
         r.submitted_by, upper(l.status) AS st, l.rows_written
  FROM r LEFT JOIN l USING (request_id)
)
SELECT day, format, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(DISTINCT submitted_by) AS BIGINT) AS submitters,
       CAST(count(*) FILTER (WHERE st = 'SUCCEEDED') AS BIGINT) AS succeeded,
       CAST(count(*) FILTER (WHERE st IN ('FAILED', 'KILLED')) AS BIGINT) AS failed,
       CAST(count(*) FILTER (WHERE st IS NULL OR st NOT IN ('SUCCEEDED', 'FAILED', 'KILLED')) AS BIGINT) AS pending,
       CAST(coalesce(sum(rows_written) FILTER (WHERE st = 'SUCCEEDED'), 0) AS BIGINT) AS rows_written
FROM j GROUP BY 1, 2
