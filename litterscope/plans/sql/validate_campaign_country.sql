-- Per campaign: located fixes, countries strictly containing some of them, fixes in none.
WITH fixes AS (SELECT DISTINCT ON (id) * FROM trajectory_point WHERE id_ref_campaign_fk IS NOT NULL),
pts AS (
  SELECT id, id_ref_campaign_fk,
         CASE WHEN the_geom.x IS NOT NULL AND the_geom.y IS NOT NULL THEN the_geom.x
              ELSE 700000 + 11754255.426096 * pow(tan(pi()/4 - radians(lat)/2) / pow((1 - 0.08181919104281579*sin(radians(lat))) / (1 + 0.08181919104281579*sin(radians(lat))), 0.08181919104281579/2), 0.725607765053269) * sin(0.725607765053269 * radians(lon - 3)) END AS px,
         CASE WHEN the_geom.x IS NOT NULL AND the_geom.y IS NOT NULL THEN the_geom.y
              ELSE 12655612.049876 - 11754255.426096 * pow(tan(pi()/4 - radians(lat)/2) / pow((1 - 0.08181919104281579*sin(radians(lat))) / (1 + 0.08181919104281579*sin(radians(lat))), 0.08181919104281579/2), 0.725607765053269) * cos(0.725607765053269 * radians(lon - 3)) END AS py
  FROM fixes
  WHERE (the_geom.x IS NOT NULL AND the_geom.y IS NOT NULL) OR (lat IS NOT NULL AND lon IS NOT NULL)
),
polys AS (SELECT code, unnest(the_geom) AS poly FROM country),
rings AS (SELECT code, unnest(poly) AS ring FROM polys),
edges AS (
  SELECT code, ring[i].x AS x1, ring[i].y AS y1, ring[i + 1].x AS x2, ring[i + 1].y AS y2
  FROM rings, range(1, len(ring)) AS r(i)
),
tests AS (
  SELECT p.id, e.code,
         sum(CASE WHEN ((e.y1 > p.py) <> (e.y2 > p.py))
                   AND p.px < e.x1 + (p.py - e.y1) * (e.x2 - e.x1) / (e.y2 - e.y1) THEN 1 ELSE 0 END) AS crossings,
         bool_or((e.x2 - e.x1) * (p.py - e.y1) - (e.y2 - e.y1) * (p.px - e.x1) = 0
                 AND p.px BETWEEN least(e.x1, e.x2) AND greatest(e.x1, e.x2)
                 AND p.py BETWEEN least(e.y1, e.y2) AND greatest(e.y1, e.y2)) AS on_edge
  FROM pts p, edges e
  GROUP BY p.id, e.code
),
inside AS (SELECT id, min(code) AS code FROM tests WHERE crossings % 2 = 1 AND NOT on_edge GROUP BY id)
SELECT p.id_ref_campaign_fk AS campaign_id, count(*) AS n_fixes, count(DISTINCT i.code) AS n_countries,
       count(*) FILTER (WHERE i.code IS NULL) AS n_outside,
       count(DISTINCT i.code) = 1 AND count(*) FILTER (WHERE i.code IS NULL) = 0 AS valid
FROM pts p LEFT JOIN inside i ON i.id = p.id
GROUP BY 1
