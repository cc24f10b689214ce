-- Per benchmark job over unique runs: run count, non-null timings in run order, their
-- mean, and the result rows of the highest-numbered run.
WITH r AS (SELECT DISTINCT * FROM bench_runs)
SELECT job_id, workload, engine, executors, CAST(count(*) AS BIGINT) AS runs,
       COALESCE(list(seconds ORDER BY run_number, run_id) FILTER (WHERE seconds IS NOT NULL), CAST([] AS DOUBLE[])) AS runs_seconds,
       avg(seconds) AS average_seconds,
       arg_max_null(result_rows, run_number * 1000000000000 + run_id) AS result_rows
FROM r GROUP BY job_id, workload, engine, executors
