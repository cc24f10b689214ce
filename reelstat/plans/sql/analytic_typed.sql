-- Every raw row typed with the analytic rules (no filtering), keyed by src_row.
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
