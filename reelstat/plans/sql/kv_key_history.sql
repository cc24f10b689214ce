-- Per key over unique writes (by seq), with the store's defaults.
WITH w AS (
  SELECT DISTINCT ON (seq) seq, COALESCE(key, 'testkey') AS key, COALESCE(value, 'hello') AS value, written_at FROM kv_writes
)
SELECT key, CAST(count(*) AS BIGINT) AS writes, CAST(count(DISTINCT value) AS BIGINT) AS distinct_values,
       min(written_at) AS first_written_at, max(written_at) AS last_written_at, arg_max(value, seq) AS last_value
FROM w GROUP BY key
