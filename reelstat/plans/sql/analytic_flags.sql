-- Every raw row with its parsed year and score and the first analytic rule it breaks
-- (null when valid).
SELECT src_row, movie_id,
  CASE
    WHEN movie_id IS NULL OR title IS NULL OR year_raw IS NULL OR score_raw IS NULL THEN 'missing_field'
    WHEN year IS NULL THEN 'bad_year'
    WHEN rating_score IS NULL THEN 'bad_score'
    WHEN year NOT BETWEEN 1880 AND 2030 THEN 'year_out_of_range'
    WHEN rating_score NOT BETWEEN 0 AND 10 THEN 'score_out_of_range'
  END AS reason
FROM (
  SELECT src_row, movie_id, title, year AS year_raw, rating_score AS score_raw,
    CASE WHEN regexp_full_match(trim(year, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(regexp_extract(trim(year, ' '), '^[+-]?[0-9]+') AS INTEGER) END AS year,
    CASE WHEN regexp_full_match(trim(rating_score, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
         THEN TRY_CAST(trim(rating_score, ' ') AS DOUBLE) END AS rating_score
  FROM movies_raw
) p
