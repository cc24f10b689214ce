-- Per production country part: distinct movies, exact mean score to 2 places, total votes.
SELECT country, movie_count,
       CAST(sign(s) * ((2 * abs(s) * 100 + d) // (2 * d)) AS DOUBLE) / 100 AS avg_rating,
       total_rating_count
FROM (
  SELECT country, CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count,
         CAST(sum(CAST(CAST(rating_score AS VARCHAR) AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) * 1000000 AS d,
         CAST(sum(rating_count) AS BIGINT) AS total_rating_count
  FROM (SELECT movie_id, rating_score, rating_count, trim(part, ' ') AS country
        FROM catalog, unnest(string_split(countries, '/')) AS u(part)) p
  WHERE country NOT IN ('', 'Unknown')
  GROUP BY country
) g
