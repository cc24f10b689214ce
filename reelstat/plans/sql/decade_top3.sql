-- Best three movies with at least 1000 votes per decade.
SELECT decade, rank_in_decade, movie_id, title, year, rating_score, rating_count
FROM (
  SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
         CAST(row_number() OVER (PARTITION BY floor(year / 10)
              ORDER BY rating_score DESC, rating_count DESC, movie_id) AS INTEGER) AS rank_in_decade,
         movie_id, title, year, rating_score, rating_count
  FROM catalog
  WHERE rating_count >= 1000
) r
WHERE rank_in_decade <= 3
