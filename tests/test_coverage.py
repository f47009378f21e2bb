import math
import random

from litterscope.operators.coverage import monitored_length

LINE = "array<array<struct<x:double,y:double>>>"


def _line(*pts):
    return [[(float(x), float(y)) for x, y in pts]]


def test_golden_river_and_segment_lengths(spark):
    # River 1 = segments (0,0)-(1000,0) and (1000,0)-(2000,0); two snapped tracks.
    lines = spark.createDataFrame([(1, _line((0, 0), (1000, 0), (2000, 0)))], f"k long, the_geom {LINE}")
    tracks = spark.createDataFrame(
        [(1, "A", _line((300, 0), (700, 0), (1100, 0))), (1, "B", _line((600, 0), (900, 0))), (1, "A2", _line((300, 0), (700, 0), (1100, 0)))],
        f"k long, track_id string, the_geom {LINE}",
    )
    got = monitored_length(lines, tracks, "k", 200.0).first()
    assert math.isclose(got.distance_monitored, 1200.0, abs_tol=1e-6)
    seg = spark.createDataFrame([(11, _line((1000, 0), (2000, 0)))], f"k long, the_geom {LINE}")
    one = spark.createDataFrame([(11, "A", _line((1100, 0)))], f"k long, track_id string, the_geom {LINE}")
    assert math.isclose(monitored_length(seg, one, "k", 200.0).first().distance_monitored, 300.0, abs_tol=1e-6)


def _dense(river, tracks, r, n=4000):
    def dist(p, a, b):
        vx, vy = b[0] - a[0], b[1] - a[1]
        vv = vx * vx + vy * vy
        t = 0.0 if vv == 0 else min(1.0, max(0.0, ((p[0] - a[0]) * vx + (p[1] - a[1]) * vy) / vv))
        return math.hypot(p[0] - a[0] - t * vx, p[1] - a[1] - t * vy)

    total = 0.0
    for a, b in zip(river, river[1:]):
        L = math.hypot(b[0] - a[0], b[1] - a[1])
        hit = 0
        for i in range(n):
            t = (i + 0.5) / n
            p = (a[0] + t * (b[0] - a[0]), a[1] + t * (b[1] - a[1]))
            if any(dist(p, c, d) <= r for tr in tracks for c, d in zip(tr, tr[1:] or tr)):
                hit += 1
        total += L * hit / n
    return total


def test_interval_union_matches_dense_sampling(spark):
    rnd = random.Random(11)
    river = [(0.0, 0.0)]
    for _ in range(6):
        river.append((river[-1][0] + rnd.uniform(100, 400), river[-1][1] + rnd.uniform(-200, 200)))
    tracks = []
    for _ in range(3):
        tr = [(rnd.uniform(0, 1500), rnd.uniform(-300, 300)) for _ in range(rnd.randint(1, 4))]
        tracks.append(tr if len(tr) > 1 else tr)
    lines = spark.createDataFrame([(1, [river])], f"k long, the_geom {LINE}")
    tdf = spark.createDataFrame([(1, str(i), [tr]) for i, tr in enumerate(tracks)], f"k long, track_id string, the_geom {LINE}")
    got = monitored_length(lines, tdf, "k", 150.0).first().distance_monitored
    total_len = sum(math.hypot(b[0] - a[0], b[1] - a[1]) for a, b in zip(river, river[1:]))
    assert abs(got - _dense(river, tracks, 150.0)) < total_len / 1000
