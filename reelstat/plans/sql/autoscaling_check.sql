-- Per run over unique requests: pods that answered, seconds from the first start to the last
-- pod's first answer, and requests, failures and mean latency before and after that.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
j AS (SELECT run_id, pod, min(finished_at) AS joined FROM r WHERE pod IS NOT NULL GROUP BY ALL),
p AS (SELECT run_id, count(*) AS pods, max(joined) AS last_join FROM j GROUP BY run_id),
s AS (SELECT r.*, pods, last_join, last_join IS NULL OR finished_at < last_join AS early,
             coalesce(status BETWEEN 200 AND 299, false) AS ok
      FROM r LEFT JOIN p ON r.run_id IS NOT DISTINCT FROM p.run_id)
SELECT run_id, coalesce(max(pods), 0)::BIGINT AS pods,
       epoch_us(max(last_join) - min(started_at)) / 1e6 AS scale_out_seconds,
       count(*) FILTER (WHERE early) AS requests_before, count(*) FILTER (WHERE NOT early) AS requests_after,
       count(*) FILTER (WHERE early AND NOT ok) AS failed_before, count(*) FILTER (WHERE NOT early AND NOT ok) AS failed_after,
       avg(duration) FILTER (WHERE early) AS avg_latency_before, avg(duration) FILTER (WHERE NOT early) AS avg_latency_after
FROM s GROUP BY run_id
