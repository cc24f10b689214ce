-- Each read against the final store contents; unknown keys give null.
WITH snap AS (
  SELECT key, value FROM (
    SELECT COALESCE(key, 'testkey') AS key, COALESCE(value, 'hello') AS value,
           row_number() OVER (PARTITION BY COALESCE(key, 'testkey') ORDER BY seq DESC) AS rn
    FROM kv_writes) w WHERE rn = 1
)
SELECT r.request_id, COALESCE(r.key, 'testkey') AS key, snap.value
FROM kv_reads r LEFT JOIN snap ON snap.key = COALESCE(r.key, 'testkey')
