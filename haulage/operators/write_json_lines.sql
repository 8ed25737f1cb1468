-- The request log, unchanged by a JSON Lines round trip.
SELECT * FROM transfer_requests
