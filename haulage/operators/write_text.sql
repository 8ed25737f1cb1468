-- Every distinct line, unchanged by a text round trip.
SELECT line AS value FROM (SELECT DISTINCT object_id, line_no, line FROM file_lines)
