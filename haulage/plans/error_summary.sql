-- Failed and killed runs grouped by the first line of the error message.
SELECT CASE WHEN error_message IS NULL THEN NULL
            ELSE regexp_replace(regexp_extract(error_message, '^([^\r\n]*)', 1),
                                '^\s+|\s+$', '', 'g') END AS error_head,
       CAST(count(*) AS BIGINT) AS runs,
       CAST(count(DISTINCT request_id) AS BIGINT) AS requests,
       max(started_at) AS last_seen
FROM transfer_runs
WHERE upper(status) IN ('FAILED', 'KILLED')
GROUP BY 1
