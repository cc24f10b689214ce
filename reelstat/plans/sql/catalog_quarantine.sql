-- Rejected raw rows with the first failed rule; valid rows after the first per id are
-- duplicates.
SELECT src_row, movie_id, reason FROM flags WHERE reason IS NOT NULL
UNION ALL
SELECT src_row, movie_id, 'duplicate' AS reason FROM (
  SELECT src_row, movie_id, row_number() OVER (PARTITION BY movie_id ORDER BY src_row) AS rn
  FROM flags WHERE reason IS NULL
) v WHERE rn > 1
