-- Per genre part (split on '/', trimmed of spaces, without '' and 'Unknown'): distinct
-- movies, mean score over (movie, part) pairs rounded half up to 2 places from exact
-- decimal sums, and total votes over the same pairs.
SELECT genre, movie_count,
       CAST(sign(s) * ((2 * abs(s) * 100 + d) // (2 * d)) AS DOUBLE) / 100 AS avg_rating,
       total_rating_count
FROM (
  SELECT genre,
         CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count,
         CAST(sum(CAST(CAST(rating_score AS VARCHAR) AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) * 1000000 AS d,
         CAST(sum(rating_count) AS BIGINT) AS total_rating_count
  FROM (SELECT movie_id, rating_score, rating_count, trim(part, ' ') AS genre
        FROM catalog, unnest(string_split(genres, '/')) AS u(part)) pairs
  WHERE genre NOT IN ('', 'Unknown')
  GROUP BY genre
) g
