-- Per client: reads, reads whose key (null means 'testkey') was ever written, misses, rate.
WITH keys AS (SELECT DISTINCT COALESCE(key, 'testkey') AS key FROM kv_writes),
r AS (SELECT client, COALESCE(key, 'testkey') AS key FROM kv_reads)
SELECT client, CAST(count(*) AS BIGINT) AS reads,
       CAST(count(keys.key) AS BIGINT) AS hits,
       CAST(count(*) - count(keys.key) AS BIGINT) AS misses,
       count(keys.key) / count(*) AS hit_rate
FROM r LEFT JOIN keys USING (key)
GROUP BY client
