-- Per run and error text over unique requests: count and share of the run.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT run_id, error, CAST(count(*) AS BIGINT) AS requests, count(*) / sum(count(*)) OVER (PARTITION BY run_id) AS share
FROM r GROUP BY 1, 2
