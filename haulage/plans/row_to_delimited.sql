-- Each request log row as one pipe-joined line, nulls as \N.
SELECT concat_ws('|',
  coalesce(CAST(request_id AS VARCHAR), '\N'), coalesce(CAST(submitted_at AS VARCHAR), '\N'),
  coalesce(submitted_by, '\N'), coalesce(file_type, '\N'), coalesce(read_path, '\N'),
  coalesce(write_path, '\N'), coalesce(arg4, '\N'), coalesce(arg5, '\N')) AS line
FROM transfer_requests
