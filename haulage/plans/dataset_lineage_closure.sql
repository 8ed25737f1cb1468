-- Root location, chain depth and parent request of every valid copy request.
WITH RECURSIVE r AS (
  SELECT * FROM (
    SELECT *, row_number() OVER (PARTITION BY request_id ORDER BY submitted_at) AS rn
    FROM transfer_requests) WHERE rn = 1
    AND lower(file_type) IN ('csv', 'json', 'parquet', 'text', 'avro', 'orc', 'custom')
), p AS (
  SELECT request_id, submitted_at,
    CASE WHEN contains(string_split(read_path, '/')[-1], '*')
         THEN read_path[:length(read_path) - length(string_split(read_path, '/')[-1]) - 1]
         ELSE read_path END AS rp0,
    write_path AS wp0
  FROM r
), p2 AS (
  SELECT request_id, submitted_at,
    CASE WHEN ends_with(rp0, '/') THEN rp0[:-2] ELSE rp0 END AS rp,
    CASE WHEN ends_with(wp0, '/') THEN wp0[:-2] ELSE wp0 END AS wp
  FROM p
), loc AS (
  SELECT request_id, submitted_at,
    CASE WHEN starts_with(rp, 's3a://') OR starts_with(rp, '/data/') THEN rp[7:] ELSE rp END AS rl,
    CASE WHEN starts_with(wp, 's3a://') OR starts_with(wp, '/data/') THEN wp[7:] ELSE wp END AS wl
  FROM p2
), par AS (
  SELECT a.request_id, a.rl,
    (SELECT b.request_id FROM loc b WHERE b.wl = a.rl AND b.submitted_at < a.submitted_at
     ORDER BY b.submitted_at DESC, b.request_id DESC LIMIT 1) AS parent_id
  FROM loc a
), chain AS (
  SELECT request_id, rl AS root, 1 AS depth FROM par WHERE parent_id IS NULL
  UNION ALL
  SELECT par.request_id, chain.root, chain.depth + 1
  FROM par JOIN chain ON par.parent_id = chain.request_id
)
SELECT chain.request_id, chain.root, CAST(chain.depth AS INTEGER) AS depth, par.parent_id
FROM chain JOIN par USING (request_id)
