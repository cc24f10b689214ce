-- Ten slowest unique requests per run, ties to the smaller request_id.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT run_id, rank, request_id, duration, status, pod FROM (
  SELECT run_id, CAST(row_number() OVER (PARTITION BY run_id ORDER BY duration DESC, request_id) AS INTEGER) AS rank,
         request_id, duration, status, pod
  FROM r
) x WHERE rank <= 10
