"""Douglas-Peucker line simplification over a table of ordered vertices.

Rule: keep both ends; find the interior vertex farthest from the chord
*segment* between the current ends (the first one on ties); if it is farther
than the tolerance keep it and recurse on both halves.  A line whose vertices
all coincide becomes a single vertex.

Tracks of bounded size are simplified whole, many of them together.  A track
longer than ``max_local`` vertices is first split by distributed rounds: each round finds every open interval's farthest vertex
with a map-side-combined aggregate, so no task holds the whole track; once an
interval is small enough it is finished locally like a short track.  Both paths
apply the same rule, so the result does not depend on the threshold.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import numpy as np
import pandas as pd
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F
from pyspark.sql.types import ArrayType, DoubleType, LongType, StructField, StructType

from litterscope.functions.geometry import with_closest
from litterscope.functions.joins import cut_lineage
from litterscope.session import ship_package

_LINE = ArrayType(StructType([StructField("x", DoubleType()), StructField("y", DoubleType())]))


def chord_distance(xs, ys, ax, ay, bx, by):
    """Distance of points to the segments a-b (NumPy)."""
    vx, vy = bx - ax, by - ay
    vv = vx * vx + vy * vy
    t = np.clip(((xs - ax) * vx + (ys - ay) * vy) / np.where(vv > 0, vv, np.inf), 0.0, 1.0)
    dx = xs - np.where(t == 0, ax, np.where(t == 1, bx, ax + t * vx))
    dy = ys - np.where(t == 0, ay, np.where(t == 1, by, ay + t * vy))
    return np.sqrt(dx * dx + dy * dy)


def dp_keep(xs: np.ndarray, ys: np.ndarray, tol: float, starts: np.ndarray | None = None) -> np.ndarray:
    """Boolean mask of the vertices Douglas-Peucker keeps (ends always kept).

    The arrays may hold several lines one after the other, which begin at
    ``starts``.  Every round splits the open intervals of all lines together.
    """
    keep = np.zeros(len(xs), dtype=bool)
    lo = np.zeros(min(len(xs), 1), np.int64) if starts is None else np.asarray(starts, np.int64)
    hi = np.append(lo[1:], len(xs))[: len(lo)] - 1
    keep[lo] = keep[hi] = True
    while (inner := hi - lo > 1).any():
        lo, hi = lo[inner], hi[inner]
        n = hi - lo - 1
        begin = np.cumsum(n) - n
        own = np.repeat(np.arange(len(n)), n)
        at = np.arange(len(own)) + np.repeat(lo + 1 - begin, n)
        a, b = lo[own], hi[own]
        d = chord_distance(xs[at], ys[at], xs[a], ys[a], xs[b], ys[b])
        most = np.maximum.reduceat(d, begin)
        far = np.flatnonzero((d == most[own]) | np.isnan(d))
        first = far[np.append(True, own[far][1:] != own[far][:-1])]
        split = most > tol
        middle = at[first[split]]
        keep[middle] = True
        lo, hi = np.concatenate([lo[split], middle]), np.concatenate([middle, hi[split]])
    return keep


def simplify_lines(lines: DataFrame, tolerance: float = 1.0, at_once: int = 250_000) -> DataFrame:
    """Simplify whole lines: the array column ``line`` of ``struct<t, i, x, y>`` becomes ``struct<x, y>`` in the order of ``t, i``.

    All other columns stay.  Lines are worked on together, about ``at_once`` vertices at a time.
    """
    place = pa.list_(pa.struct([("x", pa.float64()), ("y", pa.float64())]))

    def simplified(batch: pa.RecordBatch) -> pa.RecordBatch:
        line = batch.column("line")
        size, rows = np.diff(line.offsets.to_numpy()), line.flatten()
        own = np.repeat(np.arange(len(size)), size)
        t, i, xs, ys = (rows.field(f).to_numpy(zero_copy_only=False) for f in range(4))
        order = np.lexsort([i, t, own])
        xs, ys, starts = xs[order], ys[order], np.cumsum(size) - size
        keep = dp_keep(xs, ys, tolerance, starts)
        # A line that never leaves its first vertex is that vertex alone.
        moved = np.logical_or.reduceat((xs != xs[starts][own]) | (ys != ys[starts][own]), starts)
        keep &= moved[own]
        keep[starts] = True
        offsets = np.append(0, np.cumsum(np.add.reduceat(keep, starts, dtype=np.int64))).astype(np.int32)
        kept = pa.StructArray.from_arrays([pa.array(xs[keep]), pa.array(ys[keep])], fields=list(place.value_type))
        return batch.set_column(batch.schema.get_field_index("line"), pa.field("line", place), pa.ListArray.from_arrays(offsets, kept, type=place))

    def run(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            part = np.cumsum(np.diff(batch.column("line").offsets.to_numpy())) // at_once
            cuts = [0, *(np.flatnonzero(np.diff(part)) + 1), batch.num_rows]
            for begin, end in zip(cuts, cuts[1:]):
                if end > begin:
                    yield simplified(batch.slice(begin, end - begin))

    ship_package(lines.sparkSession)
    fields = [f if f.name != "line" else StructField("line", _LINE) for f in lines.schema.fields]
    return lines.mapInArrow(run, StructType(fields))


def _local_schema(key_fields: list[StructField]) -> StructType:
    return StructType(key_fields + [StructField("seq", LongType()), StructField("x", DoubleType()), StructField("y", DoubleType())])


def _local_fn(keys: list[str], tol: float, collapse: bool):
    def run(pdf: pd.DataFrame) -> pd.DataFrame:
        pdf = pdf.sort_values("seq", kind="stable")
        xs = pdf["x"].to_numpy(dtype=float)
        ys = pdf["y"].to_numpy(dtype=float)
        if collapse and len(xs) and (xs == xs[0]).all() and (ys == ys[0]).all():
            mask = np.zeros(len(xs), dtype=bool)
            mask[0] = True
        else:
            mask = dp_keep(xs, ys, tol)
        return pdf.loc[mask, keys + ["seq", "x", "y"]]

    return run


def simplify_vertices(
    vertices: DataFrame,
    keys: Sequence[str],
    tolerance: float = 1.0,
    max_local: int = 200_000,
) -> DataFrame:
    """Kept vertices ``keys + [seq, x, y]`` of every line.

    ``vertices`` holds ``keys + [seq, x, y]`` where ``seq`` is the 0-based
    dense position of the vertex in its line.
    """
    keys = list(keys)
    v = vertices.select(*keys, "seq", "x", "y")
    key_fields = [f for f in v.schema.fields if f.name in keys]
    key_fields = [next(f for f in key_fields if f.name == k) for k in keys]
    sizes = v.groupBy(*keys).agg(
        F.count(F.lit(1)).alias("n"),
        ((F.min("x") == F.max("x")) & (F.min("y") == F.max("y"))).alias("same"),
    )
    small_keys = sizes.where(F.col("n") <= max_local).select(*keys)
    large = sizes.where(F.col("n") > max_local)
    small = v.join(small_keys, keys, "left_semi").groupBy(*keys).applyInPandas(
        _local_fn(keys, tolerance, True), _local_schema(key_fields)
    )
    if large.limit(1).count() == 0:
        return small
    return small.unionByName(_simplify_large(v, large, keys, key_fields, tolerance, max_local))


def _simplify_large(v, large, keys, key_fields, tol, max_local) -> DataFrame:
    same = large.where("same").select(*keys)
    collapsed = v.join(same, keys, "left_semi").where(F.col("seq") == 0)
    large = large.where(~F.col("same"))
    lv = v.join(large.select(*keys, "n"), keys)
    kept = lv.where((F.col("seq") == 0) | (F.col("seq") == F.col("n") - 1)).select(*keys, "seq", "x", "y")
    ends = kept.groupBy(*keys).agg(F.min(F.struct("seq", "x", "y")).alias("lo"), F.max(F.struct("seq", "x", "y")).alias("hi"))
    active = (
        lv.where((F.col("seq") > 0) & (F.col("seq") < F.col("n") - 1))
        .join(ends, keys)
        .select(*keys, "seq", "x", "y", "lo", "hi")
    )
    active = cut_lineage(active)
    finished = [collapsed.select(*keys, "seq", "x", "y"), kept]
    local_parts = []
    # Each round cuts every long interval or settles it, so all become short enough for one group.
    while True:
        width = F.col("hi.seq") - F.col("lo.seq") - 1
        small_iv = active.where(width <= max_local)
        local_parts.append(small_iv)
        big = active.where(width > max_local)
        if big.limit(1).count() == 0:
            break
        staged = big.select("*", F.col("lo.x").alias("_ax"), F.col("lo.y").alias("_ay"), F.col("hi.x").alias("_bx"), F.col("hi.y").alias("_by"))
        staged = with_closest(staged, "x", "y", "_ax", "_ay", "_bx", "_by", prefix="_c").withColumn("_d", F.sqrt("_cd2"))
        best = staged.groupBy(*keys, F.col("lo.seq").alias("_lo")).agg(
            F.max(F.struct("_d", (-F.col("seq")).alias("_negseq"), "x", "y")).alias("b")
        )
        splits = best.where(F.col("b._d") > F.lit(tol)).select(
            *keys, "_lo", F.struct((-F.col("b._negseq")).alias("seq"), "b.x", "b.y").alias("s")
        )
        finished.append(splits.select(*keys, "s.seq", "s.x", "s.y"))
        joined = big.withColumn("_lo", F.col("lo.seq")).join(splits, [*keys, "_lo"])
        nxt = joined.where(F.col("seq") != F.col("s.seq")).select(
            *keys,
            "seq",
            "x",
            "y",
            F.when(F.col("seq") < F.col("s.seq"), F.col("lo")).otherwise(F.col("s")).alias("lo"),
            F.when(F.col("seq") < F.col("s.seq"), F.col("s")).otherwise(F.col("hi")).alias("hi"),
        )
        active = cut_lineage(nxt)
    pieces = []
    for part in local_parts:
        rows = part.select(*keys, F.col("lo.seq").alias("_iv"), "seq", "x", "y")
        lo_rows = part.select(*keys, F.col("lo.seq").alias("_iv"), "lo.seq", "lo.x", "lo.y")
        hi_rows = part.select(*keys, F.col("lo.seq").alias("_iv"), "hi.seq", "hi.x", "hi.y")
        grp = rows.unionByName(lo_rows).unionByName(hi_rows).distinct()
        fields = key_fields + [StructField("_iv", LongType())]
        pieces.append(
            grp.groupBy(*keys, "_iv")
            .applyInPandas(_local_fn(keys + ["_iv"], tol, False), _local_schema(fields))
            .select(*keys, "seq", "x", "y")
        )
    out = finished[0]
    for p in finished[1:] + pieces:
        out = out.unionByName(p)
    return out.distinct()



