import math
import random

import numpy as np
from hypothesis import given, settings
from hypothesis import strategies as st

from litterscope.functions.simplify import dp_keep, simplify_vertices
from litterscope.operators.tracks import simplified_tracks


def _seg_dist(p, a, b):
    vx, vy = b[0] - a[0], b[1] - a[1]
    vv = vx * vx + vy * vy
    t = 0.0 if vv == 0 else min(1.0, max(0.0, ((p[0] - a[0]) * vx + (p[1] - a[1]) * vy) / vv))
    return math.hypot(p[0] - (a[0] + t * vx), p[1] - (a[1] + t * vy))


def _recursive_definition(pts, tol):
    keep = {0, len(pts) - 1}

    def rec(i, j):
        if j <= i + 1:
            return
        ds = [_seg_dist(pts[k], pts[i], pts[j]) for k in range(i + 1, j)]
        m = max(ds)
        if m > tol:
            k = i + 1 + ds.index(m)
            keep.add(k)
            rec(i, k)
            rec(k, j)

    rec(0, len(pts) - 1)
    return sorted(keep)


@settings(max_examples=60, deadline=None)
@given(st.lists(st.tuples(st.integers(-20, 20), st.integers(-20, 20)), min_size=1, max_size=40))
def test_dp_matches_recursive_definition(raw):
    pts = [(float(x), float(y)) for x, y in raw]
    mask = dp_keep(np.array([p[0] for p in pts]), np.array([p[1] for p in pts]), 1.0)
    assert list(np.nonzero(mask)[0]) == _recursive_definition(pts, 1.0)


def test_distributed_rounds_equal_local(spark):
    rnd = random.Random(3)
    rows = []
    for line in range(3):
        x = y = 0.0
        for s in range(300):
            x += rnd.uniform(0, 5)
            y += rnd.uniform(-3, 3)
            rows.append((line, s, x, y))
    rows += [(9, s, 1.0, 2.0) for s in range(10)]
    df = spark.createDataFrame(rows, "k long, seq long, x double, y double")
    local = sorted(tuple(r) for r in simplify_vertices(df, ["k"], 1.0, max_local=100_000).collect())
    split = sorted(tuple(r) for r in simplify_vertices(df, ["k"], 1.0, max_local=20).collect())
    assert local == split
    assert [r for r in local if r[0] == 9] == [(9, 0, 1.0, 2.0)]


def test_lines_simplified_together_equal_single_ones():
    rnd = random.Random(5)
    lines = [[(float(rnd.randint(0, 30)), float(rnd.randint(0, 30))) for _ in range(n)] for n in (1, 2, 40, 1, 3, 90)]
    xs, ys = (np.array([p[axis] for line in lines for p in line]) for axis in (0, 1))
    starts = np.cumsum([0, *map(len, lines)])[:-1]
    expected = [begin + k for begin, line in zip(starts, lines) for k in _recursive_definition(line, 1.0)]
    assert list(np.nonzero(dp_keep(xs, ys, 1.0, starts))[0]) == expected


def test_short_and_long_tracks_are_simplified_alike(spark):
    rnd = random.Random(4)
    rows = [(line, None if i % 50 == 0 else f"2026-01-01 {i // 60 % 24:02d}:{i % 60:02d}:00", i, i + rnd.uniform(-3, 3), rnd.uniform(-3, 3)) for line in range(4) for i in range(20 + 100 * line)]
    rows += [(9, None, i, 1.0, 2.0) for i in range(150)]
    rnd.shuffle(rows)
    fixes = spark.createDataFrame(rows, "k long, at string, id long, x double, y double").selectExpr("k", "CAST(at AS timestamp_ntz) AS time", "id", "x", "y")
    whole, split = ({r.k: (r.the_geom, r.n_vertices) for r in simplified_tracks(fixes, ["k"], 1.0, most).collect()} for most in (100_000, 100))
    assert whole == split and len(whole) == 5
    assert whole[9] == ([[(1.0, 2.0)]], 1)
