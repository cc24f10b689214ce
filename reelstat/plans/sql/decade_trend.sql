-- Per decade: movies, exact mean score to 2 places, mean votes to a whole number.
SELECT decade, movie_count,
       CAST(sign(s) * ((2 * abs(s) * 100 + n * 1000000) // (2 * n * 1000000)) AS DOUBLE) / 100 AS avg_rating,
       CAST(sign(v) * ((2 * abs(v) + n) // (2 * n)) AS BIGINT) AS avg_rating_count
FROM (
  SELECT CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
         CAST(count(*) AS BIGINT) AS movie_count,
         CAST(count(*) AS HUGEINT) AS n,
         CAST(sum(CAST(CAST(rating_score AS VARCHAR) AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
         CAST(sum(rating_count) AS HUGEINT) AS v
  FROM catalog
  GROUP BY 1
) t
