import math
import random

from litterscope.operators import spatial
from litterscope.operators.spatial import nearest_points, nearest_targets


def _brute(points, edges, k):
    out = {}
    for pid, px, py in points:
        cands = []
        for tid, ax, ay, bx, by in edges:
            vx, vy = bx - ax, by - ay
            vv = vx * vx + vy * vy
            t = 0.0 if vv == 0 else min(1.0, max(0.0, ((px - ax) * vx + (py - ay) * vy) / vv))
            cx = ax if t == 0 else bx if t == 1 else ax + t * vx
            cy = ay if t == 0 else by if t == 1 else ay + t * vy
            cands.append(((px - cx) ** 2 + (py - cy) ** 2, tid))
        cands.sort()
        out[pid] = cands[:k]
    return out


def test_widening_grid_equals_brute_force(spark):
    rnd = random.Random(5)
    edges = []
    for i in range(40):
        ax, ay = rnd.uniform(0, 20000), rnd.uniform(0, 20000)
        edges.append((i, ax, ay, ax + rnd.uniform(-800, 800), ay + rnd.uniform(-800, 800)))
    edges.append((99, 5000.0, 5000.0, 5000.0, 5000.0))
    points = [(j, rnd.uniform(-30000, 50000), rnd.uniform(-30000, 50000)) for j in range(150)]
    pdf = spark.createDataFrame(points, "id long, px double, py double")
    edf = spark.createDataFrame(edges, "tid long, ax double, ay double, bx double, by double")
    want = _brute(points, edges, 3)
    got1 = {r.id: r for r in nearest_targets(pdf, edf, pid=["id"], tid=["tid"], cell=300.0).collect()}
    for pid, cands in want.items():
        assert got1[pid].tid == cands[0][1]
        assert math.isclose(got1[pid].distance, math.sqrt(cands[0][0]), rel_tol=1e-12, abs_tol=1e-9)
    got3 = {}
    for r in nearest_targets(pdf, edf, pid=["id"], tid=["tid"], k=3, cell=300.0).collect():
        got3.setdefault(r.id, []).append((r.rank, r.tid))
    for pid, cands in want.items():
        assert [t for _, t in sorted(got3[pid])] == [c[1] for c in cands]


def test_count_pyramid_finds_the_nearest_points(spark):
    """Crowded, lone and far targets, ties and points without a position."""
    rnd = random.Random(6)
    crowd = [(rnd.gauss(9000, 40), rnd.gauss(4000, 40)) for _ in range(300)]
    spots = sorted({*crowd, *((rnd.uniform(-5e5, 9e5), rnd.uniform(0, 3e4)) for _ in range(60)), (0.0, 100.0), (0.0, -100.0), (100.0, 0.0)})
    points = [(i, rnd.uniform(-6e5, 1e6), rnd.uniform(-2e5, 2e5)) for i in range(80)] + [(80, 0.0, 0.0), (81, *crowd[0]), (82, None, 1.0)]
    near = spark.createDataFrame(points, "id long, px double, py double")
    targets = spark.createDataFrame([(i, *s) for i, s in enumerate(spots)], "tid long, ax double, ay double")
    for k in (1, 5, 400):
        want = _brute(points[:-1], [(i, x, y, x, y) for i, (x, y) in enumerate(spots)], k)
        found = {}
        for r in sorted(nearest_points(near, targets, pid="id", tid=["tid"], k=k).collect()):
            found.setdefault(r.id, {})[r.rank] = (r.tid, r.distance)
        assert found.keys() == want.keys()
        for i, rows in want.items():
            assert [found[i][rank + 1][0] for rank in range(len(rows))] == [t for _, t in rows] and len(found[i]) == len(rows)
            assert all(math.isclose(found[i][rank + 1][1] ** 2, d2, rel_tol=1e-9, abs_tol=1e-9) for rank, (d2, _) in enumerate(rows))
    assert nearest_points(near, targets.limit(0), pid="id", tid=["tid"]).count() == 0


def test_far_points_are_measured_against_few_targets(spark, monkeypatch):
    """Positions with swapped coordinates lie far from every river; they must not meet all of them."""
    rnd, pairs = random.Random(7), []
    edges = [(i, x, y, x + 200, y + 90) for i, (x, y) in enumerate((rnd.uniform(0, 6e4), rnd.uniform(0, 6e4)) for _ in range(1500))]
    points = [(i, rnd.choice([-1, 1]) * rnd.uniform(1e6, 3e6), rnd.uniform(-3e6, 3e6)) for i in range(60)]
    measure = spatial.with_closest

    def counted(met, *columns):
        pairs.append(met.where("ax IS NOT NULL").count())
        return measure(met, *columns)

    monkeypatch.setattr(spatial, "with_closest", counted)
    near = nearest_targets(
        spark.createDataFrame(points, "id long, px double, py double"),
        spark.createDataFrame(edges, "tid long, ax double, ay double, bx double, by double"),
        pid=["id"],
        tid=["tid"],
    )
    assert {r.id: r.tid for r in near.collect()} == {i: best[0][1] for i, best in _brute(points, edges, 1).items()}
    assert sum(pairs) < len(points) * len(edges) / 10
