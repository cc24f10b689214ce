-- Ten movies with at least 1000 votes whose score most exceeds their decade's mean
-- (mean over all movies of the decade; margin from the unrounded mean, both rounded
-- half up to 2 places exactly).
WITH m AS (
  SELECT *, CAST(CAST(rating_score AS VARCHAR) AS DECIMAL(18, 6)) AS score_dec,
         CAST(floor(year / 10) * 10 AS INTEGER) AS decade
  FROM catalog
), means AS (
  SELECT decade, CAST(count(*) AS HUGEINT) AS n, CAST(sum(score_dec) * 1000000 AS HUGEINT) AS s
  FROM m GROUP BY decade
), scored AS (
  SELECT m.movie_id, m.title, m.year, m.decade, m.rating_score,
         CAST(sign(means.s) * ((2 * abs(means.s) * 100 + means.n * 1000000) // (2 * means.n * 1000000)) AS DOUBLE) / 100 AS decade_avg_rating,
         CAST(CAST(score_dec * 1000000 AS HUGEINT) * means.n - means.s AS HUGEINT) AS num,
         means.n * 1000000 AS den,
         m.rating_count
  FROM m JOIN means USING (decade)
  WHERE m.rating_count >= 1000
)
SELECT movie_id, title, year, decade, rating_score, decade_avg_rating,
       CAST(sign(num) * ((2 * abs(num) * 100 + den) // (2 * den)) AS DOUBLE) / 100 AS rating_above_decade_avg,
       rating_count
FROM scored
ORDER BY rating_above_decade_avg DESC, rating_count DESC, movie_id
LIMIT 10
