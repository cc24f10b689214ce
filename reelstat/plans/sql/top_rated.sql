-- The ten best-scored movies with at least 1000 votes (ties: more votes, smaller id).
SELECT movie_id, title, year, rating_score, rating_count, genres, countries
FROM catalog
WHERE rating_count >= 1000
ORDER BY rating_score DESC, rating_count DESC, movie_id
LIMIT 10
