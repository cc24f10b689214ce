-- The five earliest-arriving raw rows, unchanged.
SELECT * FROM movies_raw ORDER BY src_row LIMIT 5
