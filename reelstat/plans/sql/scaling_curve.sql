-- Per workload and executor count n >= 2: speedup over one executor and implied fraction.
WITH r AS (SELECT DISTINCT * FROM bench_runs),
jobs AS (SELECT job_id, workload, engine, executors, avg(seconds) AS average_seconds FROM r GROUP BY 1, 2, 3, 4),
conf AS (SELECT workload, executors, avg(average_seconds) AS t FROM jobs WHERE engine = 'pyspark' GROUP BY 1, 2),
s AS (
  SELECT m.workload, m.executors,
         CASE WHEN one.t IS NOT NULL AND m.t <> 0 THEN one.t / m.t END AS speedup
  FROM conf m LEFT JOIN conf one ON one.workload = m.workload AND one.executors = 1
  WHERE m.executors >= 2
)
SELECT workload, executors, speedup,
       CASE WHEN speedup IS NULL THEN NULL WHEN speedup <= 0 THEN 0.0
            ELSE least(greatest((1 - 1 / speedup) / (1 - 1.0 / executors), 0.0), 1.0) END AS parallel_fraction
FROM s
