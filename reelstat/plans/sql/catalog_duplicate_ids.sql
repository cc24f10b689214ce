-- Ids on two or more raw rows, and whether the copies differ in any other catalog field.
SELECT movie_id, CAST(count(*) AS BIGINT) AS copies, min(src_row) AS first_src_row, max(src_row) AS last_src_row,
       count(DISTINCT (title, original_title, year, rating_score, rating_count, collect_count,
                       genres, countries, directors, summary)) > 1 AS conflicting
FROM movies_raw
WHERE movie_id IS NOT NULL
GROUP BY movie_id
HAVING count(*) >= 2
