-- Records of '.json' result files (any case), BOM removed, parsed as strict JSON.
WITH d AS (
  SELECT file_id, regexp_replace(content, '^\x{FEFF}', '') AS rec FROM result_files WHERE lower(path) LIKE '%.json'
)
SELECT file_id,
       COALESCE(CASE WHEN json_valid(rec) THEN json_type(rec) = 'OBJECT' END, false) AS parsed,
       CASE WHEN json_valid(rec) THEN json_extract_string(rec, '$.engine') END AS engine,
       CASE WHEN json_valid(rec) THEN TRY_CAST(json_extract(rec, '$.executors') AS INTEGER) END AS executors,
       CASE WHEN json_valid(rec) THEN TRY_CAST(json_extract(rec, '$.runs_seconds') AS DOUBLE[]) END AS runs_seconds,
       CASE WHEN json_valid(rec) THEN TRY_CAST(json_extract(rec, '$.average_seconds') AS DOUBLE) END AS average_seconds,
       CASE WHEN json_valid(rec) THEN TRY_CAST(json_extract(rec, '$.result_rows') AS BIGINT) END AS result_rows
FROM d
