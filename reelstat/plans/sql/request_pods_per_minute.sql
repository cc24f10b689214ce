-- Per run and UTC minute: completed unique requests and distinct answering pods.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT run_id, date_trunc('minute', finished_at) AS minute, CAST(count(*) AS BIGINT) AS completed,
       CAST(count(DISTINCT pod) AS BIGINT) AS pods
FROM r GROUP BY 1, 2
