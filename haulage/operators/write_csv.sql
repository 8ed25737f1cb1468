-- The run log, unchanged by a headerless CSV round trip.
SELECT * FROM transfer_runs
