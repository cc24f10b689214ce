-- Per job: the record of its result line with the largest line_no, parsed as strict JSON.
WITH lines AS (SELECT DISTINCT job_id, line_no, line FROM job_logs),
marked AS (
  SELECT job_id, line_no, regexp_extract(line, 'A3_RESULT_JSON=(\{.*\})', 1) AS rec FROM lines
),
best AS (
  SELECT j.job_id, r.rec
  FROM (SELECT DISTINCT job_id FROM lines) j
  LEFT JOIN (SELECT job_id, arg_max(rec, line_no) AS rec FROM marked WHERE rec <> '' GROUP BY job_id) r USING (job_id)
)
SELECT job_id, rec IS NOT NULL AS found,
       COALESCE(CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' END, false) AS parsed,
       CASE WHEN json_valid(rec) THEN json_extract_string(rec, '$.engine') END AS engine,
       CASE WHEN json_valid(rec) THEN TRY_CAST(json_extract(rec, '$.executors') AS INTEGER) END AS executors,
       CASE WHEN json_valid(rec) THEN TRY_CAST(json_extract(rec, '$.runs_seconds') AS DOUBLE[]) END AS runs_seconds,
       CASE WHEN json_valid(rec) THEN TRY_CAST(json_extract(rec, '$.average_seconds') AS DOUBLE) END AS average_seconds,
       CASE WHEN json_valid(rec) THEN TRY_CAST(json_extract(rec, '$.result_rows') AS BIGINT) END AS result_rows
FROM best
