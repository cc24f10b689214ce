-- Ten (genre, movie) pairs with at least 1000 votes whose score most exceeds the genre's
-- mean over its distinct movies.
WITH d AS (
  SELECT DISTINCT genre, movie_id, title, rating_score, rating_count,
         CAST(CAST(rating_score AS VARCHAR) AS DECIMAL(18, 6)) AS score_dec
  FROM parts
), means AS (
  SELECT genre, CAST(count(*) AS HUGEINT) AS n, CAST(sum(score_dec) * 1000000 AS HUGEINT) AS s FROM d GROUP BY genre
), scored AS (
  SELECT d.genre, d.movie_id, d.title, d.rating_score,
         CAST(sign(means.s) * ((2 * abs(means.s) * 100 + means.n * 1000000) // (2 * means.n * 1000000)) AS DOUBLE) / 100 AS genre_avg_rating,
         CAST(CAST(score_dec * 1000000 AS HUGEINT) * means.n - means.s AS HUGEINT) AS num,
         means.n * 1000000 AS den,
         d.rating_count
  FROM d JOIN means USING (genre)
  WHERE d.rating_count >= 1000
)
SELECT genre, movie_id, title, rating_score, genre_avg_rating,
       CAST(sign(num) * ((2 * abs(num) * 100 + den) // (2 * den)) AS DOUBLE) / 100 AS margin,
       rating_count
FROM scored
ORDER BY margin DESC, rating_count DESC, movie_id, genre
LIMIT 10
