-- Per genre over the minimal catalog: distinct movies and the unrounded mean score.
SELECT genre, CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count, avg(rating_score) AS avg_rating
FROM (SELECT movie_id, rating_score, trim(part, ' ') AS genre
      FROM minimal, unnest(string_split(genres, '/')) AS u(part)) pairs
WHERE genre NOT IN ('', 'Unknown')
GROUP BY genre
