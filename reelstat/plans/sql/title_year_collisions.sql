-- Trimmed titles released in the same year under two or more ids.
SELECT trim(title, ' ') AS title_key, year, CAST(count(*) AS BIGINT) AS movie_count, list(movie_id ORDER BY movie_id) AS movie_ids
FROM catalog
GROUP BY 1, 2
HAVING count(*) >= 2
