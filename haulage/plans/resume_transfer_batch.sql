-- Requests whose latest run did not succeed, or that never ran.
WITH r AS (SELECT DISTINCT request_id FROM transfer_requests),
l AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id
                                 ORDER BY attempt DESC, started_at DESC, run_id DESC) AS rn
    FROM transfer_runs) WHERE rn = 1
)
SELECT r.request_id, CAST(coalesce(l.attempt + 1, 1) AS INTEGER) AS next_attempt,
       upper(l.status) AS last_status
FROM r LEFT JOIN l USING (request_id)
WHERE NOT coalesce(upper(trim(l.status)) = 'SUCCEEDED', false)
