-- Per UTC load day: raw rows, analytically valid rows, distinct valid movies and movies
-- whose first valid load is that day.
WITH f AS (
  SELECT f.movie_id, CAST(m.loaded_at AS DATE) AS load_day, f.reason IS NULL AS valid
  FROM flags f JOIN movies_raw m USING (src_row)
),
firsts AS (SELECT movie_id, min(load_day) AS load_day FROM f WHERE valid GROUP BY movie_id)
SELECT d.load_day, CAST(count(*) AS BIGINT) AS raw_rows, CAST(count(*) FILTER (WHERE valid) AS BIGINT) AS valid_rows,
       CAST(count(DISTINCT movie_id) FILTER (WHERE valid) AS BIGINT) AS movies,
       CAST((SELECT count(*) FROM firsts WHERE firsts.load_day = d.load_day) AS BIGINT) AS new_movies
FROM f d GROUP BY d.load_day
