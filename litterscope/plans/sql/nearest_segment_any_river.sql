-- Brute force: every located fix against every segment edge; nearest y2 distance, then segment id.
WITH fixes AS (
  SELECT DISTINCT ON (id) id,
         CASE WHEN the_geom.x IS NOT NULL THEN the_geom.x END AS gx,
         CASE WHEN the_geom.y IS NOT NULL THEN the_geom.y END AS gy,
         lat, lon
  FROM trajectory_point WHERE id_ref_campaign_fk IS NOT NULL
),
pos AS (
  SELECT id, gx AS px, gy AS py FROM fixes WHERE gx IS NOT NULL AND gy IS NOT NULL
  UNION ALL
  SELECT id,
         700000 + 11754255.426096 * pow(tan(pi()/4 - radians(lat)/2) / pow((1 - 0.08181919104281579*sin(radians(lat))) / (1 + 0.08181919104281579*sin(radians(lat))), 0.08181919104281579/2), 0.725607765053269) * sin(0.725607765053269 * radians(lon - 3)),
         12655612.049876 - 11754255.426096 * pow(tan(pi()/4 - radians(lat)/2) / pow((1 - 0.08181919104281579*sin(radians(lat))) / (1 + 0.08181919104281579*sin(radians(lat))), 0.08181919104281579/2), 0.725607765053269) * cos(0.725607765053269 * radians(lon - 3))
  FROM fixes WHERE (gx IS NULL OR gy IS NULL) AND lat IS NOT NULL AND lon IS NOT NULL
),
parts AS (
  SELECT s.id AS segment_id, s.id_ref_river_fk AS river_id, unnest(s.the_geom) AS pts FROM segment s
),
edges AS (
  SELECT segment_id, river_id, pts[i].x AS x1, pts[i].y AS y1,
         pts[CASE WHEN len(pts) = 1 THEN 1 ELSE i + 1 END].x AS x2,
         pts[CASE WHEN len(pts) = 1 THEN 1 ELSE i + 1 END].y AS y2
  FROM parts, range(1, greatest(len(pts), 2)) AS r(i)
),
cand AS (
  SELECT p.id, e.segment_id, e.river_id,
         CASE WHEN (e.x2-e.x1)*(e.x2-e.x1)+(e.y2-e.y1)*(e.y2-e.y1) > 0
              THEN least(1.0, greatest(0.0, ((p.px-e.x1)*(e.x2-e.x1)+(p.py-e.y1)*(e.y2-e.y1)) / ((e.x2-e.x1)*(e.x2-e.x1)+(e.y2-e.y1)*(e.y2-e.y1))))
              ELSE 0.0 END AS t,
         p.px, p.py, e.x1, e.y1, e.x2, e.y2
  FROM pos p, edges e
),
dist AS (
  SELECT id, segment_id, river_id,
         (px - CASE WHEN t = 0 THEN x1 WHEN t = 1 THEN x2 ELSE x1 + t*(x2-x1) END) ** 2
       + (py - CASE WHEN t = 0 THEN y1 WHEN t = 1 THEN y2 ELSE y1 + t*(y2-y1) END) ** 2 AS d2
  FROM cand
)
SELECT id, w.s AS segment_id, w.r AS river_id, distance
FROM (
  SELECT id, arg_min({'s': segment_id, 'r': river_id}, (d2, segment_id)) AS w, sqrt(min(d2)) AS distance
  FROM dist GROUP BY id
)
