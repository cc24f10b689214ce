-- Per workload (second path segment): pandas and Spark mean times, speedups, the
-- 1-to-2-executor speedup, the clamped parallel fraction and Amdahl's prediction. Log files
-- use their last complete result line.
WITH d AS (
  SELECT path, regexp_replace(content, '^\x{FEFF}', '') AS body, split_part(path, '/', 2) AS workload FROM result_files
),
r AS (
  SELECT workload,
         CASE WHEN lower(path) LIKE '%.json' THEN body
              ELSE regexp_extract_all(body, 'A3_RESULT_JSON=(\{[^\n]*\})', 1)[-1] END AS rec
  FROM d
),
recs AS (
  SELECT workload, json_extract_string(rec, '$.engine') AS engine,
         TRY_CAST(json_extract(rec, '$.executors') AS INTEGER) AS executors,
         TRY_CAST(json_extract(rec, '$.average_seconds') AS DOUBLE) AS average_seconds
  FROM r WHERE CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' ELSE false END
),
t AS (
  SELECT workload,
         avg(average_seconds) FILTER (WHERE engine = 'pandas') AS pandas_seconds,
         avg(average_seconds) FILTER (WHERE engine = 'pyspark' AND executors = 1) AS spark1_seconds,
         avg(average_seconds) FILTER (WHERE engine = 'pyspark' AND executors = 2) AS spark2_seconds
  FROM recs GROUP BY workload
),
s AS (
  SELECT *,
         CASE WHEN spark1_seconds <> 0 THEN pandas_seconds / spark1_seconds END AS speedup1,
         CASE WHEN spark2_seconds <> 0 THEN pandas_seconds / spark2_seconds END AS speedup2,
         CASE WHEN spark2_seconds <> 0 THEN spark1_seconds / spark2_seconds END AS spark_speedup
  FROM t
),
f AS (
  SELECT *, CASE WHEN spark_speedup IS NULL THEN NULL WHEN spark_speedup <= 0 THEN 0.0
                 ELSE least(greatest(2 * (1 - 1 / spark_speedup), 0.0), 1.0) END AS parallel_fraction
  FROM s
)
SELECT workload, pandas_seconds, spark1_seconds, spark2_seconds, speedup1, speedup2, spark_speedup, parallel_fraction,
       1 / ((1 - parallel_fraction) + parallel_fraction / 2) AS amdahl_speedup
FROM f
