-- The run log with the date of its start, read back from day folders.
SELECT *, CAST(started_at AS DATE) AS day FROM transfer_runs
