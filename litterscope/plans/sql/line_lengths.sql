-- Planar length of every river and segment line: sum over parts of consecutive-vertex distances.
WITH lines AS (
  SELECT 'river' AS kind, id, the_geom FROM river
  UNION ALL
  SELECT 'segment', id, the_geom FROM segment
),
parts AS (SELECT kind, id, unnest(the_geom) AS pts FROM lines WHERE the_geom IS NOT NULL),
steps AS (
  SELECT kind, id, sqrt((pts[i+1].x - pts[i].x) ** 2 + (pts[i+1].y - pts[i].y) ** 2) AS d
  FROM parts, range(1, len(pts)) AS r(i)
)
SELECT l.kind, l.id,
       CASE WHEN l.the_geom IS NULL THEN NULL ELSE coalesce((SELECT sum(d) FROM steps s WHERE s.kind = l.kind AND s.id = l.id), 0.0) END AS length_m,
       CASE WHEN l.the_geom IS NULL THEN NULL ELSE len(l.the_geom) END AS n_parts
FROM lines l
