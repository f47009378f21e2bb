-- Distinct sightings per state (via strict containment in a municipality) and litter type name.
WITH s AS (SELECT DISTINCT ON (id) * FROM trash),
pts AS (SELECT id, the_geom.x AS px, the_geom.y AS py FROM s WHERE the_geom.x IS NOT NULL AND the_geom.y IS NOT NULL),
polys AS (SELECT code, unnest(the_geom) AS poly FROM municipality),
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
muni AS (SELECT id, min(code) AS code FROM tests WHERE crossings % 2 = 1 AND NOT on_edge GROUP BY id),
labelled AS (
  SELECT s.id, st.code AS state_code, coalesce(tt.name, 'no_type') AS type_name
  FROM s
  LEFT JOIN muni ON muni.id = s.id
  LEFT JOIN municipality m ON m.code = muni.code
  LEFT JOIN department d ON d.id = m.id_ref_department_fk
  LEFT JOIN admin_state st ON st.id = d.id_ref_state_fk
  LEFT JOIN trash_type tt ON tt.id = s.id_ref_trash_type_fk
)
SELECT state_code, type_name, count(DISTINCT id) AS n FROM labelled GROUP BY 1, 2
