-- Per workload: 1-to-2-executor speedup, clamped parallel fraction and Amdahl's prediction.
WITH r AS (SELECT DISTINCT * FROM bench_runs),
jobs AS (SELECT job_id, workload, engine, executors, avg(seconds) AS average_seconds FROM r GROUP BY 1, 2, 3, 4),
conf AS (SELECT workload, engine, executors, avg(average_seconds) AS t FROM jobs GROUP BY 1, 2, 3),
w AS (
  SELECT workload,
         max(t) FILTER (WHERE engine = 'pyspark' AND executors = 1) AS t1,
         max(t) FILTER (WHERE engine = 'pyspark' AND executors = 2) AS t2
  FROM conf GROUP BY workload
),
s AS (SELECT workload, CASE WHEN t2 <> 0 THEN t1 / t2 END AS speedup FROM w),
f AS (
  SELECT workload, speedup,
         CASE WHEN speedup IS NULL THEN NULL WHEN speedup <= 0 THEN 0.0
              ELSE least(greatest(2 * (1 - 1 / speedup), 0.0), 1.0) END AS parallel_fraction
  FROM s
)
SELECT workload, speedup, parallel_fraction, 1 / ((1 - parallel_fraction) + parallel_fraction / 2) AS theoretical_speedup FROM f
