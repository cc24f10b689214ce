-- Raw rows, rows left by descriptive cleaning, and rows removed.
SELECT CAST(b AS BIGINT) AS rows_before, CAST(a AS BIGINT) AS rows_after, CAST(b - a AS BIGINT) AS rows_removed
FROM (SELECT (SELECT count(*) FROM movies_raw) AS b, (SELECT count(*) FROM descriptive) AS a) t
