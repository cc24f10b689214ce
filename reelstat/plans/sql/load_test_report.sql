-- Per run over unique requests: successes (2xx), failures, elapsed seconds from first
-- start to last finish, requests per second and mean latency.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT run_id, requests, ok, requests - ok AS failed, elapsed_seconds,
       CASE WHEN elapsed_seconds > 0 THEN requests / elapsed_seconds ELSE 0.0 END AS rps, avg_latency
FROM (
  SELECT run_id, CAST(count(*) AS BIGINT) AS requests,
         CAST(count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS BIGINT) AS ok,
         (epoch_us(max(finished_at)) - epoch_us(min(started_at))) / 1000000.0 AS elapsed_seconds,
         avg(duration) AS avg_latency
  FROM r GROUP BY run_id
) t
