-- Count, mean, sample standard deviation, min and max of the four numeric columns of the
-- descriptively cleaned catalog.
SELECT 'year' AS column_name, CAST(count(year) AS BIGINT) AS count, avg(year) AS mean,
       CASE WHEN count(year) >= 2 THEN stddev_samp(year) END AS stddev, CAST(min(year) AS DOUBLE) AS min, CAST(max(year) AS DOUBLE) AS max
FROM descriptive
UNION ALL
SELECT 'rating_score', CAST(count(rating_score) AS BIGINT), avg(rating_score),
       CASE WHEN count(rating_score) >= 2 THEN stddev_samp(rating_score) END, min(rating_score), max(rating_score)
FROM descriptive
UNION ALL
SELECT 'rating_count', CAST(count(rating_count) AS BIGINT), avg(rating_count),
       CASE WHEN count(rating_count) >= 2 THEN stddev_samp(rating_count) END, CAST(min(rating_count) AS DOUBLE), CAST(max(rating_count) AS DOUBLE)
FROM descriptive
UNION ALL
SELECT 'collect_count', CAST(count(collect_count) AS BIGINT), avg(collect_count),
       CASE WHEN count(collect_count) >= 2 THEN stddev_samp(collect_count) END, CAST(min(collect_count) AS DOUBLE), CAST(max(collect_count) AS DOUBLE)
FROM descriptive
