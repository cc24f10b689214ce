-- Per country part and decade: distinct movies and exact mean score over (movie, part) pairs.
SELECT country, decade, movie_count,
       CAST(sign(s) * ((2 * abs(s) * 100 + d) // (2 * d)) AS DOUBLE) / 100 AS avg_rating
FROM (
  SELECT trim(part, ' ') AS country, CAST(floor(year / 10) * 10 AS INTEGER) AS decade,
         CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count,
         CAST(sum(CAST(CAST(rating_score AS VARCHAR) AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) * 1000000 AS d
  FROM catalog, unnest(string_split(countries, '/')) AS u(part)
  WHERE trim(part, ' ') NOT IN ('', 'Unknown')
  GROUP BY 1, 2
) g
