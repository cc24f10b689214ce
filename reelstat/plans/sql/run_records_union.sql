-- Records of result files: JSON documents whole, log files by their last complete result
-- line; only files whose record is a JSON object give a row.
WITH d AS (
  SELECT file_id, job_id, path, regexp_replace(content, '^\x{FEFF}', '') AS body FROM result_files
),
r AS (
  SELECT file_id, job_id,
         CASE WHEN lower(path) LIKE '%.json' THEN 'json' ELSE 'log' END AS source,
         CASE WHEN lower(path) LIKE '%.json' THEN body
              ELSE regexp_extract_all(body, 'A3_RESULT_JSON=(\{[^\n]*\})', 1)[-1] END AS rec
  FROM d
)
SELECT file_id, job_id, source,
       json_extract_string(rec, '$.engine') AS engine,
       TRY_CAST(json_extract(rec, '$.executors') AS INTEGER) AS executors,
       TRY_CAST(json_extract(rec, '$.runs_seconds') AS DOUBLE[]) AS runs_seconds,
       TRY_CAST(json_extract(rec, '$.average_seconds') AS DOUBLE) AS average_seconds,
       TRY_CAST(json_extract(rec, '$.result_rows') AS BIGINT) AS result_rows
FROM (SELECT * FROM r WHERE CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' ELSE false END) ok
