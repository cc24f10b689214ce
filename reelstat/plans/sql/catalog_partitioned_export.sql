-- Rows of the analytic catalog per decade folder.
SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade, CAST(count(*) AS BIGINT) AS movie_count
FROM catalog GROUP BY 1
