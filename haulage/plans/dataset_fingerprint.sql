-- Order-independent fingerprint of each object's lines: sum mod 2^64 of the first
-- 8 bytes of each line's SHA-256.
WITH l AS (SELECT DISTINCT object_id, line_no, line FROM file_lines)
SELECT object_id, CAST(count(*) AS BIGINT) AS lines,
       format('{:016x}', (sum(CAST(('0x' || substr(sha256(line), 1, 16))::UBIGINT AS HUGEINT))
                          % CAST('18446744073709551616' AS HUGEINT))::UBIGINT) AS fingerprint
FROM l GROUP BY 1
