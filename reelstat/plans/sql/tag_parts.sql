-- Genre parts of the analytic catalog: one row per (movie, part), parts split on '/',
-- trimmed of spaces, without '' and 'Unknown'.
SELECT movie_id, title, year, rating_score, rating_count, trim(part, ' ') AS genre
FROM catalog, unnest(string_split(genres, '/')) AS u(part)
WHERE trim(part, ' ') NOT IN ('', 'Unknown')
