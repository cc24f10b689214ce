-- The analytically cleaned catalog: required fields present, 'Unknown' placeholders,
-- numbers parsed from text (fraction dropped for whole numbers), null counts as 0,
-- year 1880-2030 and score 0-10, and the earliest-arriving valid row per movie_id.
SELECT movie_id, title, original_title, year, rating_score, rating_count, collect_count,
       genres, countries, directors, summary
FROM (
  SELECT *, row_number() OVER (PARTITION BY movie_id ORDER BY src_row) AS rn
  FROM (
    SELECT src_row, movie_id, title, original_title,
      CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_extract(trim(year, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS year,
      CASE WHEN regexp_full_match(trim(rating_score, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(trim(rating_score, ' ') AS DOUBLE) END AS rating_score,
      COALESCE(CASE WHEN regexp_full_match(trim(rating_count, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_extract(trim(rating_count, ' '), '^[+-]?[0-9]+') AS BIGINT) END, 0) AS rating_count,
      COALESCE(CASE WHEN regexp_full_match(trim(collect_count, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
           THEN TRY_CAST(regexp_extract(trim(collect_count, ' '), '^[+-]?[0-9]+') AS BIGINT) END, 0) AS collect_count,
      COALESCE(genres, 'Unknown') AS genres,
      COALESCE(countries, 'Unknown') AS countries,
      COALESCE(directors, 'Unknown') AS directors,
      summary
    FROM movies_raw
    WHERE movie_id IS NOT NULL AND title IS NOT NULL AND year IS NOT NULL AND rating_score IS NOT NULL
  ) parsed
  WHERE year BETWEEN 1880 AND 2030 AND rating_score BETWEEN 0 AND 10
) ranked
WHERE rn = 1
