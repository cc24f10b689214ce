-- Per run and pod over unique requests: load, successes, mean and largest latency.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT run_id, pod, CAST(count(*) AS BIGINT) AS requests,
       CAST(count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS BIGINT) AS ok,
       avg(duration) AS avg_latency, max(duration) AS max_latency
FROM r GROUP BY run_id, pod
