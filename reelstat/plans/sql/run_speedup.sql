-- Per configuration: mean of job means and the pandas baseline divided by it.
WITH r AS (SELECT DISTINCT * FROM bench_runs),
jobs AS (SELECT job_id, workload, engine, executors, avg(seconds) AS average_seconds FROM r GROUP BY 1, 2, 3, 4),
conf AS (SELECT workload, engine, executors, avg(average_seconds) AS average_seconds FROM jobs GROUP BY 1, 2, 3),
base AS (SELECT workload, avg(average_seconds) AS b FROM conf WHERE engine = 'pandas' GROUP BY 1)
SELECT c.workload, c.engine, c.executors,
       CASE WHEN c.engine = 'pandas' THEN 'Pandas' ELSE 'PySpark (' || c.executors || ' executor)' END AS label,
       c.average_seconds,
       CASE WHEN c.average_seconds <> 0 THEN base.b / c.average_seconds END AS speedup_vs_baseline
FROM conf c LEFT JOIN base USING (workload)
