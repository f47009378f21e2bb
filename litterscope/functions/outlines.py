"""Outlines of an area that is given as intervals in horizontal strips."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pandas as pd


def merge_intervals(group: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Overlapping intervals of each group (whole numbers from 0) merged into disjoint ones."""
    order, n = np.lexsort([lo, group]), len(lo)
    group, lo, hi = group[order], lo[order], hi[order]
    by_hi = np.argsort(hi)
    rank = np.empty(n, np.int64)
    rank[by_hi] = np.arange(n)
    # The farthest end so far in each group; a later group always outranks an earlier one.
    reach = hi[by_hi[np.maximum.accumulate(group * n + rank) - group * n]]
    first = np.flatnonzero(np.append(True, (group[1:] != group[:-1]) | (lo[1:] > reach[:-1]))[:n])
    return group[first], lo[first], reach[np.append(first[1:], n)[: len(first)] - 1]


def covered_strips(own, ax, ay, bx, by, radius: float, height: float, at_once: int = 1_000_000) -> Iterator[tuple[np.ndarray, ...]]:
    """The ground within ``radius`` of edges a-b in strips of ``height``, measured at their middle: ``own, strip, lo, hi``.

    Edges of the same ``own`` are merged, about ``at_once`` strips at a time.
    """
    low = np.floor((np.minimum(ay, by) - radius) / height).astype(np.int64)
    count = np.floor((np.maximum(ay, by) + radius) / height).astype(np.int64) - low + 1
    vx, vy = bx - ax, by - ay
    # Seen along a strip, the outermost ground belongs to the point of the edge that lies this much lower or higher.
    lean = radius * vx * np.sign(vy) / np.where(vy != 0, np.hypot(vx, vy), 1.0)
    part = np.cumsum(count) // at_once
    for rows in np.split(np.arange(len(ax)), np.flatnonzero(np.diff(part)) + 1):
        n = count[rows]
        e = np.repeat(rows, n)
        strip = low[e] + np.arange(len(e)) - np.repeat(np.cumsum(n) - n, n)
        above, slope = (strip + 0.5) * height - ay[e], np.where(vy != 0, vy, 1.0)[e]
        ends, met = [], np.ones(len(e), bool)
        for side in (-1, 1):
            t = np.where(vy[e] != 0, np.clip((above + side * lean[e]) / slope, 0.0, 1.0), vx[e] * side > 0)
            rest = radius**2 - (above - t * vy[e]) ** 2
            met &= rest >= 0
            ends.append(ax[e] + t * vx[e] + side * np.sqrt(np.maximum(rest, 0.0)))
        # A strip met in one spot has no ground, and would cut the outline in two.
        met &= ends[0] < ends[1]
        e, strip, lo, hi = e[met], strip[met], ends[0][met], ends[1][met]
        if len(e):
            base, span = strip.min(), strip.max() - strip.min() + 1
            group, lo, hi = merge_intervals(own[e] * span + strip - base, lo, hi)
            yield group // span, group % span + base, lo, hi


def trace_outlines(strip: np.ndarray, lo: np.ndarray, hi: np.ndarray) -> pd.DataFrame:
    """Closed rings around disjoint intervals ``[lo, hi]`` of strips of height 1: ``part, area, xs, ys``.

    On the line between two strips the covered ground of both cancels, and what
    is left runs from every odd corner to the next even one.  Each corner thus
    has one side up or down and one along the line, so following them closes
    rings, with the area on their left.  Rings that share an interval belong to
    one part; holes have a negative area.
    """
    n = len(strip)
    # Corners of an interval: bottom and top of its left side, bottom and top of its right side.
    x, y = np.repeat(np.column_stack([lo, hi]).ravel(), 2), np.repeat(strip, 4) + np.tile([0, 1], 2 * n)
    order = np.lexsort([np.tile([1, 1, 0, 0], n), x, y])
    along = np.empty(4 * n, np.int64)
    along[order[::2]], along[order[1::2]] = order[1::2], order[::2]
    follow, ring, rings = along[np.arange(4 * n) ^ 1].tolist(), [-1] * (4 * n), []
    for start in range(1, 4 * n, 4):
        at, passed = start, []
        while ring[at] < 0:
            ring[at] = len(rings)
            passed.append(at)
            at = follow[at]
        if passed:
            rings.append(np.array(passed))

    left, right, part = np.array(ring[1::4]), np.array(ring[2::4]), np.arange(len(rings))
    while (part[left] != part[right]).any():
        least = np.minimum(part[left], part[right])
        np.minimum.at(part, left, least)
        np.minimum.at(part, right, least)
        part = part[part]

    found = []
    for label, sides in zip(part, rings):
        corners = np.column_stack([sides, sides ^ 1]).ravel()
        xs, ys = x[corners], y[corners]
        turns = (xs != np.roll(xs, 1)) | (xs != np.roll(xs, -1))
        xs, ys = np.append(xs[turns], xs[turns][0]), np.append(ys[turns], ys[turns][0])
        area = ((xs[:-1] - xs[0]) * ys[1:] - (xs[1:] - xs[0]) * ys[:-1]).sum() / 2
        found.append((label, area, xs, ys.astype(float)))
    return pd.DataFrame(found, columns=["part", "area", "xs", "ys"])
