-- Valid typed rows (analytic rules, no dedupe); per id the latest load wins, ties to the
-- larger src_row.
WITH ranked AS (
  SELECT f.src_row,
         row_number() OVER (PARTITION BY f.movie_id ORDER BY m.loaded_at DESC, f.src_row DESC) AS rn
  FROM flags f JOIN movies_raw m USING (src_row)
  WHERE f.reason IS NULL
)
SELECT c.movie_id, c.title, c.original_title, c.year, c.rating_score, c.rating_count, c.collect_count,
       c.genres, c.countries, c.directors, c.summary, m.loaded_at
FROM ranked r
JOIN typed c USING (src_row)
JOIN movies_raw m USING (src_row)
WHERE r.rn = 1
