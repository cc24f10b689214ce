-- For every load day, the latest valid row of each movie up to that day, and from these
-- rows the genre statistics: exact half-up means over (movie, part) pairs.
WITH days AS (
  SELECT DISTINCT CAST(loaded_at AS DATE) AS load_day FROM movies_raw
),
catalogs AS (
  SELECT d.load_day, f.src_row,
         row_number() OVER (PARTITION BY d.load_day, f.movie_id ORDER BY m.loaded_at DESC, f.src_row DESC) AS rn
  FROM flags f
  JOIN movies_raw m USING (src_row)
  JOIN days d ON CAST(m.loaded_at AS DATE) <= d.load_day
  WHERE f.reason IS NULL
),
pairs AS (
  SELECT c.load_day, t.movie_id, t.rating_score, t.rating_count, trim(part, ' ') AS genre
  FROM catalogs c JOIN typed t USING (src_row), unnest(string_split(t.genres, '/')) AS u(part)
  WHERE c.rn = 1
),
sums AS (
  SELECT load_day, genre,
         CAST(count(DISTINCT movie_id) AS BIGINT) AS movie_count,
         CAST(sum(CAST(CAST(rating_score AS VARCHAR) AS DECIMAL(18, 6))) * 1000000 AS HUGEINT) AS s,
         CAST(count(*) AS HUGEINT) * 1000000 AS d,
         CAST(sum(rating_count) AS BIGINT) AS total_rating_count
  FROM pairs
  WHERE genre NOT IN ('', 'Unknown')
  GROUP BY load_day, genre
)
SELECT load_day, genre, movie_count, CAST((2 * s * 100 + d) // (2 * d) AS DOUBLE) / 100 AS avg_rating, total_rating_count
FROM sums
