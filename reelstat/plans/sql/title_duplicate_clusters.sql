-- Movies linked by the same year and the same trimmed title or non-blank trimmed original
-- title, transitively; one row per movie in a cluster of two or more.
WITH RECURSIVE keys AS (
  SELECT movie_id, 't|' || year || '|' || trim(title, ' ') AS k FROM catalog
  UNION ALL
  SELECT movie_id, 'o|' || year || '|' || trim(original_title, ' ') FROM catalog
  WHERE original_title IS NOT NULL AND trim(original_title, ' ') <> ''
),
edges AS (SELECT DISTINCT a.movie_id AS a, b.movie_id AS b FROM keys a JOIN keys b ON a.k = b.k AND a.movie_id <> b.movie_id),
reach(a, b) AS (
  SELECT a, b FROM edges
  UNION
  SELECT reach.a, edges.b FROM reach JOIN edges ON reach.b = edges.a
),
clusters AS (SELECT a AS movie_id, least(a, min(b)) AS cluster_id FROM reach GROUP BY a)
SELECT movie_id, cluster_id, CAST(count(*) OVER (PARTITION BY cluster_id) AS BIGINT) AS cluster_size FROM clusters
