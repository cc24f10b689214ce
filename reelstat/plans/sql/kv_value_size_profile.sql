-- Per key over unique writes (defaults applied): empty, small (< 1 KB) and large values.
WITH w AS (
  SELECT DISTINCT ON (seq) seq, COALESCE(key, 'testkey') AS key, COALESCE(value, 'hello') AS value FROM kv_writes
)
SELECT key, CAST(count(*) AS BIGINT) AS writes,
       CAST(count(*) FILTER (WHERE octet_length(encode(value)) = 0) AS BIGINT) AS empty_values,
       CAST(count(*) FILTER (WHERE octet_length(encode(value)) > 0 AND octet_length(encode(value)) < 1024) AS BIGINT) AS small_values,
       CAST(count(*) FILTER (WHERE octet_length(encode(value)) >= 1024) AS BIGINT) AS large_values,
       CAST(max(octet_length(encode(value))) AS BIGINT) AS max_value_bytes
FROM w GROUP BY key
