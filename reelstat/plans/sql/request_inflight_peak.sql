-- Peak concurrency per run on [started_at, finished_at) and the first instant reaching it.
WITH r AS (SELECT DISTINCT ON (request_id) * FROM http_requests),
levels AS (
  SELECT s.run_id, s.t,
         (SELECT count(*) FROM r WHERE r.run_id = s.run_id AND r.started_at <= s.t AND r.finished_at > s.t) AS inflight
  FROM (SELECT DISTINCT run_id, started_at AS t FROM r) s
),
peaks AS (SELECT run_id, max(inflight) AS peak FROM levels GROUP BY run_id)
SELECT l.run_id, CAST(p.peak AS BIGINT) AS peak_inflight, min(l.t) AS peak_at
FROM levels l JOIN peaks p ON l.run_id = p.run_id AND l.inflight = p.peak
GROUP BY l.run_id, p.peak
