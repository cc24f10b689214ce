-- Id, parsed score and genres; all three present and the score parsable; earliest row per id.
SELECT movie_id, rating_score, genres
FROM (
  SELECT movie_id, genres, src_row,
         CASE WHEN regexp_full_match(trim(rating_score, ' '), '[+-]?[0-9]+(\.[0-9]+)?')
              THEN TRY_CAST(trim(rating_score, ' ') AS DOUBLE) END AS rating_score
  FROM movies_raw
  WHERE movie_id IS NOT NULL AND rating_score IS NOT NULL AND genres IS NOT NULL
) p
WHERE rating_score IS NOT NULL
QUALIFY row_number() OVER (PARTITION BY movie_id ORDER BY src_row) = 1
