-- Running totals per run in completion order, at every 500th request and the last.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
o AS (
  SELECT run_id, finished_at,
         row_number() OVER (PARTITION BY run_id ORDER BY finished_at, request_id) AS k,
         count(*) OVER (PARTITION BY run_id) AS total,
         sum(CASE WHEN status BETWEEN 200 AND 299 THEN 1 ELSE 0 END) OVER (PARTITION BY run_id ORDER BY finished_at, request_id ROWS UNBOUNDED PRECEDING) AS ok,
         min(started_at) OVER (PARTITION BY run_id) AS first_start
  FROM r
)
SELECT run_id, CAST(k AS BIGINT) AS completed, CAST(total AS BIGINT) AS total, CAST(ok AS BIGINT) AS ok,
       (epoch_us(finished_at) - epoch_us(first_start)) / 1000000.0 AS elapsed_seconds
FROM o WHERE k % 500 = 0 OR k = total
