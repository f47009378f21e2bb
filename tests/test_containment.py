import random

from litterscope.operators.spatial import point_in_polygons

POLYGON = "array<array<array<struct<x:double,y:double>>>>"


def ring(*points):
    return [(float(x), float(y)) for x, y in points + points[:1]]


def strictly_inside(polygon, x, y):
    inside = False
    for r in (r for part in polygon for r in part):
        for (ax, ay), (bx, by) in zip(r, r[1:]):
            if (bx - ax) * (y - ay) == (by - ay) * (x - ax) and min(ax, bx) <= x <= max(ax, bx) and min(ay, by) <= y <= max(ay, by):
                return False
            if (ay > y) != (by > y) and x < ax + (y - ay) * (bx - ax) / (by - ay):
                inside = not inside
    return inside


def test_points_in_polygons_equal_brute_force(spark):
    rnd = random.Random(2)
    jagged = ring(*[(x, 100 + rnd.randint(0, 30)) for x in range(0, 400, 4)], (400, 0), (200, -40), (0, 0))
    polygons = {
        "a": [[jagged, ring((50, 20), (90, 20), (90, 60), (50, 60))]],
        "b": [[ring((50, 20), (90, 20), (90, 60), (50, 60))], [ring((500, 0), (520, 0), (510, 40))]],
        "c": [[ring((400, 0), (800, 0), (800, 90), (400, 90))]],
        "empty": None,
    }
    points = [(rnd.uniform(-20, 820), rnd.uniform(-60, 150)) for _ in range(600)]
    # Corners, edges and heights of vertices.
    points += [(400, 0), (50, 20), (70, 20), (90, 40), (510, 40), (510, 20), (600, 0), (200, -40), (200, 0), (10, 20), (10, 60), (799, 45), (1e7, 1e7)]
    rows = [(i, float(x), float(y)) for i, (x, y) in enumerate(points)] + [(-1, None, 1.0)]
    got = point_in_polygons(
        spark.createDataFrame(rows, "id long, px double, py double"),
        spark.createDataFrame(list(polygons.items()), f"code string, the_geom {POLYGON}"),
        pid=["id"],
        poly_id="code",
    )
    want = {}
    for i, x, y in rows[:-1]:
        holders = [code for code, polygon in polygons.items() if polygon and strictly_inside(polygon, x, y)]
        if holders:
            want[i] = min(holders)
    assert {r.id: r.code for r in got.collect()} == want
