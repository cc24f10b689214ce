-- Movies per unordered pair of distinct genre parts.
WITH d AS (SELECT DISTINCT movie_id, genre FROM parts)
SELECT a.genre AS genre_a, b.genre AS genre_b, CAST(count(*) AS BIGINT) AS movie_count
FROM d a JOIN d b ON a.movie_id = b.movie_id AND a.genre < b.genre
GROUP BY 1, 2
