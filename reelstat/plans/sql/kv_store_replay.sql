-- Final store contents: per key (null means 'testkey'), the value (null means 'hello')
-- of the write with the largest seq.
SELECT key, value, seq FROM (
  SELECT COALESCE(key, 'testkey') AS key, COALESCE(value, 'hello') AS value, seq,
         row_number() OVER (PARTITION BY COALESCE(key, 'testkey') ORDER BY seq DESC) AS rn
  FROM kv_writes
) w WHERE rn = 1
