-- Best three movies with at least 1000 votes per genre, each movie once per genre.
SELECT genre, rank_in_genre, movie_id, title, rating_score, rating_count
FROM (
  SELECT genre, movie_id, title, rating_score, rating_count,
         CAST(row_number() OVER (PARTITION BY genre ORDER BY rating_score DESC, rating_count DESC, movie_id) AS INTEGER) AS rank_in_genre
  FROM (SELECT DISTINCT genre, movie_id, title, rating_score, rating_count FROM parts) d
  WHERE rating_count >= 1000
) r
WHERE rank_in_genre <= 3
