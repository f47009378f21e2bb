"""Outlines traced around strips against the cells that they cover."""

import numpy as np

from litterscope.functions.outlines import covered_strips, trace_outlines


def crossings(rings, x, y):
    """How many ring sides lie to the right of a point."""
    return sum(
        int(((r.ys[:-1] > y) != (r.ys[1:] > y))[r.xs[:-1] > x].sum()) for r in rings.itertuples()
    )


def test_rings_enclose_exactly_the_covered_cells():
    rng = np.random.default_rng(3)
    for share in (0.2, 0.5, 0.8, 1.0):
        for _ in range(25):
            cells = rng.random((9, 12)) < share
            padded = np.pad(cells, ((0, 0), (1, 1))).astype(int)
            strip, lo = np.nonzero(np.diff(padded, axis=1) == 1)
            hi = np.nonzero(np.diff(padded, axis=1) == -1)[1]
            rings = trace_outlines(strip - 4, lo.astype(float), hi.astype(float))
            assert rings["area"].sum() == cells.sum()
            for part, own in rings.groupby("part"):
                assert (own["area"] > 0).sum() == 1, "one outer ring a part"
            for r in rings.itertuples():
                assert (r.xs[0], r.ys[0]) == (r.xs[-1], r.ys[-1])
                assert ((np.diff(r.xs) == 0) != (np.diff(r.ys) == 0)).all()
            for row in range(9):
                for column in range(12):
                    assert crossings(rings, column + 0.5, row - 3.5) % 2 == cells[row, column]
            # No two rings run along the same border.
            sides = [
                (min(a, b), max(a, b), y)
                for r in rings.itertuples()
                for a, b, y, z in zip(r.xs[:-1], r.xs[1:], r.ys[:-1], r.ys[1:])
                if y == z
            ]
            length = sum(b - a for a, b, _ in sides)
            assert length == np.abs(np.diff(np.pad(cells, ((1, 1), (0, 0))).astype(int), axis=0)).sum()


def test_covered_strips_hold_the_ground_near_the_edges():
    rng = np.random.default_rng(8)
    own = np.repeat([0, 1, 2], 6)
    a, b = rng.integers(0, 60, (2, 18, 2)).astype(float)
    b[3], b[4, 1], b[5, 0] = a[3], a[4, 1], a[5, 0]
    found = [r for part in covered_strips(own, *a.T, *b.T, 9.0, 2.0, at_once=40) for r in zip(*part)]
    for group in range(3):
        p, q = a[own == group], b[own == group]
        for strip in range(-6, 36):
            for x in np.arange(-12.3, 75.0, 1.7):
                y, v = strip * 2.0 + 1.0, q - p
                t = np.clip(((x - p[:, 0]) * v[:, 0] + (y - p[:, 1]) * v[:, 1]) / np.maximum((v**2).sum(1), 1e-9), 0, 1)
                near = np.hypot(*(p + t[:, None] * v - [x, y]).T).min() <= 9.0
                assert near == any(g == group and s == strip and lo <= x <= hi for g, s, lo, hi in found)


def test_ground_around_a_single_position_is_one_disc():
    at = np.array([5.0])
    (_, strip, lo, hi), = covered_strips(np.array([0]), at, at, at, at, 200.0, 10.0)
    rings = trace_outlines(strip, lo, hi)
    assert len(rings) == 1
    assert abs(rings["area"][0] * 10.0 - np.pi * 200.0**2) < 1000.0
