-- The first twenty listing rows by object_id.
SELECT * FROM objects ORDER BY object_id LIMIT 20
