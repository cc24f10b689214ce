-- Each read with the largest-seq write to its key written at or before the read.
WITH w AS (
  SELECT DISTINCT COALESCE(key, 'testkey') AS key, COALESCE(value, 'hello') AS value, seq, written_at FROM kv_writes
), r AS (
  SELECT request_id, COALESCE(key, 'testkey') AS key, read_at FROM kv_reads
)
SELECT request_id, key, value, seq FROM (
  SELECT r.request_id, r.key, w.value, w.seq,
         row_number() OVER (PARTITION BY r.request_id ORDER BY w.seq DESC NULLS LAST) AS rn
  FROM r LEFT JOIN w ON w.key = r.key AND w.written_at <= r.read_at
) x WHERE rn = 1
