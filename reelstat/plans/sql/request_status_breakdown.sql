-- Per run and status class over unique requests: count and share of the run.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
c AS (
  SELECT run_id,
         CASE WHEN status IS NULL THEN 'none'
              WHEN status BETWEEN 100 AND 599 THEN CAST(status // 100 AS VARCHAR) || 'xx'
              ELSE 'other' END AS status_class
  FROM r
)
SELECT run_id, status_class, CAST(count(*) AS BIGINT) AS requests,
       count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM c GROUP BY 1, 2
