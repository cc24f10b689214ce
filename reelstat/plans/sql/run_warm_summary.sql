-- Per configuration over unique runs, failed ones included: jobs, mean cold and warm seconds, ratio.
WITH r AS (SELECT DISTINCT * FROM bench_runs)
SELECT workload, engine, executors, CAST(count(DISTINCT job_id) AS BIGINT) AS jobs,
       avg(seconds) FILTER (WHERE run_number = 1) AS cold_seconds,
       avg(seconds) FILTER (WHERE run_number >= 2) AS warm_seconds,
       CASE WHEN avg(seconds) FILTER (WHERE run_number >= 2) <> 0
            THEN avg(seconds) FILTER (WHERE run_number = 1) / avg(seconds) FILTER (WHERE run_number >= 2) END AS cold_to_warm
FROM r GROUP BY 1, 2, 3
