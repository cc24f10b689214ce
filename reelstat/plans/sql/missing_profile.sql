-- Per catalog column: values null or blank after trimming spaces, and their percentage.
WITH c AS (
  SELECT column_name, CAST(missing AS BIGINT) AS missing_count, n
  FROM (
    SELECT count(*) AS n,
      count(*) FILTER (WHERE movie_id IS NULL OR trim(CAST(movie_id AS VARCHAR), ' ') = '') AS movie_id,
      count(*) FILTER (WHERE title IS NULL OR trim(title, ' ') = '') AS title,
      count(*) FILTER (WHERE original_title IS NULL OR trim(original_title, ' ') = '') AS original_title,
      count(*) FILTER (WHERE year IS NULL OR trim(year, ' ') = '') AS year,
      count(*) FILTER (WHERE rating_score IS NULL OR trim(rating_score, ' ') = '') AS rating_score,
      count(*) FILTER (WHERE rating_count IS NULL OR trim(rating_count, ' ') = '') AS rating_count,
      count(*) FILTER (WHERE collect_count IS NULL OR trim(collect_count, ' ') = '') AS collect_count,
      count(*) FILTER (WHERE genres IS NULL OR trim(genres, ' ') = '') AS genres,
      count(*) FILTER (WHERE countries IS NULL OR trim(countries, ' ') = '') AS countries,
      count(*) FILTER (WHERE directors IS NULL OR trim(directors, ' ') = '') AS directors,
      count(*) FILTER (WHERE summary IS NULL OR trim(summary, ' ') = '') AS summary
    FROM movies_raw
  ) wide
  UNPIVOT (missing FOR column_name IN (movie_id, title, original_title, year, rating_score, rating_count,
                                       collect_count, genres, countries, directors, summary))
)
SELECT column_name, missing_count,
       CASE WHEN n > 0 THEN CAST((2 * CAST(missing_count AS HUGEINT) * 10000 + n) // (2 * n) AS DOUBLE) / 100 END AS missing_pct
FROM c
