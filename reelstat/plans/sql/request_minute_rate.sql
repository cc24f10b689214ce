-- Per run and UTC minute of completion over unique requests.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests)
SELECT run_id, date_trunc('minute', finished_at) AS minute, CAST(count(*) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE status BETWEEN 200 AND 299) AS BIGINT) AS ok, avg(duration) AS avg_latency
FROM r GROUP BY 1, 2
