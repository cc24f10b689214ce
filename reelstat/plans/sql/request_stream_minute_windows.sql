-- Per run and UTC minute of completion over unique requests: counted, successful and late
-- (ingested more than 10 minutes after the window's end) requests.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests ORDER BY request_id, ingested_at),
w AS (
  SELECT run_id, date_trunc('minute', finished_at) AS window_start, status,
         ingested_at > date_trunc('minute', finished_at) + INTERVAL 11 MINUTE AS late
  FROM r
)
SELECT run_id, window_start,
       CAST(count(*) FILTER (WHERE NOT late) AS BIGINT) AS completed,
       CAST(count(*) FILTER (WHERE NOT late AND status BETWEEN 200 AND 299) AS BIGINT) AS ok,
       CAST(count(*) FILTER (WHERE late) AS BIGINT) AS dropped
FROM w GROUP BY 1, 2
