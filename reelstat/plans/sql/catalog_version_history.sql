-- Valid typed rows in order of arrival; a row that equals its predecessor opens no version.
WITH arrived AS (
  SELECT c.*, m.loaded_at,
         md5(concat_ws('|', coalesce(c.title, chr(1)), coalesce(c.original_title, chr(1)), c.year, c.rating_score,
                       c.rating_count, c.collect_count, coalesce(c.genres, chr(1)), coalesce(c.countries, chr(1)),
                       coalesce(c.directors, chr(1)), coalesce(c.summary, chr(1)))) AS digest
  FROM flags f JOIN typed c USING (src_row) JOIN movies_raw m USING (src_row)
  WHERE f.reason IS NULL
), compared AS (
  SELECT *, lag(digest) OVER (PARTITION BY movie_id ORDER BY loaded_at, src_row) AS before
  FROM arrived
)
SELECT movie_id, row_number() OVER w AS version, loaded_at AS valid_from, lead(loaded_at) OVER w AS valid_to,
       title, original_title, year, rating_score, rating_count, collect_count, genres, countries, directors, summary
FROM compared
WHERE before IS NULL OR before <> digest
WINDOW w AS (PARTITION BY movie_id ORDER BY loaded_at, src_row)
