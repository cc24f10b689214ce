-- Best three movies with at least 1000 votes per director name part.
WITH d AS (
  SELECT DISTINCT trim(part, ' ') AS director, movie_id, title, rating_score, rating_count
  FROM catalog, unnest(string_split(directors, '/')) AS u(part)
  WHERE trim(part, ' ') NOT IN ('', 'Unknown') AND rating_count >= 1000
)
SELECT director, rank_in_director, movie_id, title, rating_score, rating_count FROM (
  SELECT *, CAST(row_number() OVER (PARTITION BY director ORDER BY rating_score DESC, rating_count DESC, movie_id) AS INTEGER) AS rank_in_director
  FROM d
) r WHERE rank_in_director <= 3
