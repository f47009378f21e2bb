"""Monitored river length: the part of a line within a radius of survey tracks.

No polygons are built.  The set of points within ``r`` of a track edge is
convex (a stadium), so it meets a straight river edge ``a + t(b - a)`` in one
interval of ``t``: the hull of the intervals cut by the two end discs and the
rectangle between them.  River and track edges meet through a grid equi join
on ``(key, cell)``; intervals are clipped to [0, 1], merged per river edge, and
their total times the edge length is the monitored length.  Overlapping tracks
therefore count once, and a duplicated track changes nothing.

Merging runs in two stages, first per (edge, salt) then per edge, so a river
edge that very many campaigns surveyed is spread over many tasks.
"""

from __future__ import annotations

from collections.abc import Iterator, Sequence

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litterscope.functions.geometry import explode_edges, point
from litterscope.functions.outlines import covered_strips, trace_outlines
from litterscope.session import ship_package

_EMPTY_LO = 1e300
_EMPTY_HI = -1e300


def _linear_interval(alpha: Column, beta: Column, lo: Column, hi: Column) -> tuple[Column, Column]:
    """Interval of t with lo <= alpha + beta t <= hi (arguments should be plain columns)."""
    t1 = F.try_divide(lo - alpha, beta)
    t2 = F.try_divide(hi - alpha, beta)
    inside = (alpha >= lo) & (alpha <= hi)
    a = F.when(beta != 0, F.least(t1, t2)).when(inside, F.lit(-_EMPTY_LO)).otherwise(F.lit(_EMPTY_LO))
    b = F.when(beta != 0, F.greatest(t1, t2)).when(inside, F.lit(_EMPTY_LO)).otherwise(F.lit(_EMPTY_HI))
    return a, b


def with_covered_interval(pairs: DataFrame, r: float) -> DataFrame:
    """Add ``lo, hi``: the part [lo, hi] of [0, 1] of river edge a-b within ``r`` of track edge c-d.

    Intermediate quantities are separate columns so that each is computed once
    and the generated code stays small.
    """
    col = F.col
    rr = F.lit(float(r))
    df = pairs.select(
        "*",
        (col("bx") - col("ax")).alias("_vx"),
        (col("by") - col("ay")).alias("_vy"),
        (col("dx") - col("cx")).alias("_wx"),
        (col("dy") - col("cy")).alias("_wy"),
    )
    df = df.select(
        "*",
        (col("_vx") * col("_vx") + col("_vy") * col("_vy")).alias("_A"),
        (col("_wx") * col("_wx") + col("_wy") * col("_wy")).alias("_ww"),
        (col("ax") - col("cx")).alias("_ocx"),
        (col("ay") - col("cy")).alias("_ocy"),
        (col("ax") - col("dx")).alias("_odx"),
        (col("ay") - col("dy")).alias("_ody"),
    )
    for end in ("c", "d"):
        ox, oy = col(f"_o{end}x"), col(f"_o{end}y")
        df = df.withColumn(f"_B{end}", 2 * (col("_vx") * ox + col("_vy") * oy)).withColumn(
            f"_C{end}", ox * ox + oy * oy - rr * rr
        )
        df = df.withColumn(f"_D{end}", col(f"_B{end}") * col(f"_B{end}") - 4 * col("_A") * col(f"_C{end}"))
        df = df.withColumn(f"_S{end}", F.sqrt(F.when(col(f"_D{end}") >= 0, col(f"_D{end}"))))
        df = df.withColumn(
            f"_l{end}", F.when(col(f"_D{end}") >= 0, (-col(f"_B{end}") - col(f"_S{end}")) / (2 * col("_A"))).otherwise(_EMPTY_LO)
        ).withColumn(
            f"_h{end}", F.when(col(f"_D{end}") >= 0, (-col(f"_B{end}") + col(f"_S{end}")) / (2 * col("_A"))).otherwise(_EMPTY_HI)
        )
    # Rectangle: 0 <= (p - c).w <= w.w and |w x (p - c)| <= r |w|.
    df = df.select(
        "*",
        (col("_ocx") * col("_wx") + col("_ocy") * col("_wy")).alias("_sa"),
        (col("_vx") * col("_wx") + col("_vy") * col("_wy")).alias("_sb"),
        (col("_wx") * col("_ocy") - col("_wy") * col("_ocx")).alias("_ha"),
        (col("_wx") * col("_vy") - col("_wy") * col("_vx")).alias("_hb"),
        (rr * F.sqrt(col("_ww"))).alias("_rw"),
    )
    s_lo, s_hi = _linear_interval(col("_sa"), col("_sb"), F.lit(0.0), col("_ww"))
    h_lo, h_hi = _linear_interval(col("_ha"), col("_hb"), -col("_rw"), col("_rw"))
    df = df.select("*", s_lo.alias("_slo"), s_hi.alias("_shi"), h_lo.alias("_hlo"), h_hi.alias("_hhi"))
    df = df.withColumn("_lr", F.when(col("_ww") > 0, F.greatest("_slo", "_hlo")).otherwise(_EMPTY_LO)).withColumn(
        "_hr", F.when(col("_ww") > 0, F.least("_shi", "_hhi")).otherwise(_EMPTY_HI)
    )
    parts = [("_lc", "_hc"), ("_ld", "_hd"), ("_lr", "_hr")]
    lo = F.least(*[F.when(col(l) <= col(h), col(l)).otherwise(_EMPTY_LO) for l, h in parts])
    hi = F.greatest(*[F.when(col(l) <= col(h), col(h)).otherwise(_EMPTY_HI) for l, h in parts])
    # Filters on ``lo`` must not move below these columns: each would then repeat all of the above many
    # times over, which no longer compiles.  Spark leaves them above an expression that depends on the row's number.
    df = df.withColumn("lo", F.when(F.monotonically_increasing_id() >= 0, F.greatest(lo, F.lit(0.0)))).withColumn("hi", F.least(hi, F.lit(1.0)))
    return df.drop(*[c for c in df.columns if c.startswith("_") and c not in pairs.columns])


def _merge_islands(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Merge overlapping [lo, hi] intervals within each group into disjoint islands."""
    group = list(group)
    w = Window.partitionBy(*group).orderBy("lo", "hi")
    prev = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    marked = df.withColumn("_new", F.when(prev.isNull() | (F.col("lo") > prev), 1).otherwise(0))
    marked = marked.withColumn("_island", F.sum("_new").over(w.rowsBetween(Window.unboundedPreceding, 0)))
    return marked.groupBy(*group, "_island").agg(F.min("lo").alias("lo"), F.max("hi").alias("hi")).drop("_island")


def _union_length(df: DataFrame, group: Sequence[str]) -> DataFrame:
    """Total length of the union of [lo, hi] intervals per group."""
    group = list(group)
    w = Window.partitionBy(*group).orderBy("lo", "hi")
    prev = F.max("hi").over(w.rowsBetween(Window.unboundedPreceding, -1))
    part = F.greatest(F.lit(0.0), F.col("hi") - F.greatest(F.col("lo"), F.coalesce(prev, F.col("lo"))))
    return df.withColumn("_part", part).groupBy(*group).agg(F.sum("_part").alias("covered_t"))


def monitored_length(
    lines: DataFrame,
    tracks: DataFrame,
    key: str,
    radius_m: float = 200.0,
    cell: float | None = None,
    salt: int = 16,
    line: str | None = None,
) -> DataFrame:
    """Per ``key``: length of its line within ``radius_m`` of any of its tracks.

    ``lines``: ``key, the_geom`` (the river or segment); ``tracks``: ``key,
    track_id, the_geom`` (survey lines on that key).  Keys without tracks are
    absent; keys with tracks get a length (possibly 0).  If several lines share
    a key and its tracks, ``line`` names the column that tells them apart, and
    the lengths are per ``line``.
    """
    own = [key] if line is None else [key, line]
    r = float(radius_m)
    cell = float(cell or max(4 * r, 500.0))
    c = F.lit(cell)
    ledges = explode_edges(lines.select(*own, "the_geom"), "the_geom", own).where(
        (F.col("ax") != F.col("bx")) | (F.col("ay") != F.col("by"))
    )
    ledges = ledges.withColumn("eid", F.struct("part", "edge")).withColumn(
        "elen", F.sqrt((F.col("bx") - F.col("ax")) ** 2 + (F.col("by") - F.col("ay")) ** 2)
    )
    lc = ledges.select(
        "*",
        F.floor(F.least("ax", "bx") / c).alias("lx0"),
        F.floor(F.greatest("ax", "bx") / c).alias("lx1"),
        F.floor(F.least("ay", "by") / c).alias("ly0"),
        F.floor(F.greatest("ay", "by") / c).alias("ly1"),
    )
    lc = lc.withColumn("gx", F.explode(F.sequence("lx0", "lx1"))).withColumn("gy", F.explode(F.sequence("ly0", "ly1")))
    tedges = explode_edges(tracks.select(key, "track_id", "the_geom"), "the_geom", [key, "track_id"])
    tedges = tedges.select(
        key,
        "track_id",
        F.col("part").alias("tpart"),
        F.col("edge").alias("tedge"),
        F.col("ax").alias("cx"),
        F.col("ay").alias("cy"),
        F.col("bx").alias("dx"),
        F.col("by").alias("dy"),
    ).dropDuplicates([key, "cx", "cy", "dx", "dy"])
    rr = F.lit(r)
    tc = tedges.select(
        "*",
        F.floor((F.least("cx", "dx") - rr) / c).alias("tx0"),
        F.floor((F.greatest("cx", "dx") + rr) / c).alias("tx1"),
        F.floor((F.least("cy", "dy") - rr) / c).alias("ty0"),
        F.floor((F.greatest("cy", "dy") + rr) / c).alias("ty1"),
    )
    tc = tc.withColumn("gx", F.explode(F.sequence("tx0", "tx1"))).withColumn("gy", F.explode(F.sequence("ty0", "ty1")))
    pairs = tc.join(lc, [key, "gx", "gy"]).where(
        (F.col("gx") == F.greatest("lx0", "tx0")) & (F.col("gy") == F.greatest("ly0", "ty0"))
    )
    iv = with_covered_interval(pairs, r).select(
        *own, "eid", "elen", "lo", "hi", (F.abs(F.xxhash64("cx", "cy", "dx", "dy")) % salt).alias("_salt")
    )
    iv = iv.where(F.col("lo") <= F.col("hi"))
    islands = _merge_islands(iv, [*own, "eid", "elen", "_salt"])
    per_edge = _union_length(islands, [*own, "eid", "elen"])
    covered = per_edge.groupBy(own[-1]).agg(F.sum(F.col("covered_t") * F.col("elen")).alias("distance_monitored"))
    surveyed = tracks.select(key).distinct()
    if line is not None:
        surveyed = lines.select(*own).join(surveyed, key, "left_semi").select(line).distinct()
    return surveyed.join(covered, own[-1], "left").select(
        own[-1], F.coalesce("distance_monitored", F.lit(0.0)).alias("distance_monitored")
    )


def monitored_area(tracks: DataFrame, key: str, radius_m: float = 200.0, strip_m: float = 10.0) -> DataFrame:
    """Per ``key``: the ground within ``radius_m`` of any of its tracks (column ``the_geom``).

    The buffers are measured in strips ``strip_m`` high, each as wide as at its
    middle and merged within the strip, so overlapping tracks count once.  The
    strips' outlines are then joined into closed rings.  Returns ``key,
    the_geom_monitored`` (parts that share no border, each its outer ring and
    then its holes) and ``area_m2``.
    """
    edges = explode_edges(tracks.select(key, "the_geom"), "the_geom", [key]).dropDuplicates([key, "ax", "ay", "bx", "by"])
    # An edge takes little room but meets many strips, so edges are spread by number rather than by size.  Those close
    # to each other stay together: they cover much the same ground, which is merged before it is sent on.
    tasks = int(tracks.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    place = [F.col(key), F.floor(F.col("ax") / 5000), F.floor(F.col("ay") / 5000)]
    edges = edges.repartition(tasks, *place).sortWithinPartitions(*place).select(key, "ax", "ay", "bx", "by")

    def cover(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            own = batch.column(0).dictionary_encode()
            ends = [batch.column(i).to_numpy() for i in range(1, 5)]
            for edge, strip, lo, hi in covered_strips(own.indices.to_numpy(), *ends, radius_m, strip_m):
                yield pa.RecordBatch.from_arrays([own.dictionary.take(pa.array(edge)), *map(pa.array, (strip, lo, hi))], names=[key, "strip", "lo", "hi"])

    ship_package(tracks.sparkSession)
    kind = edges.schema[key].dataType.simpleString()
    islands = _merge_islands(edges.mapInArrow(cover, f"`{key}` {kind}, strip long, lo double, hi double"), [key, "strip"])

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["strip", "lo"])
        rings = trace_outlines(rows["strip"].to_numpy(), rows["lo"].to_numpy(), rows["hi"].to_numpy())
        rings["ys"] = [ys * strip_m for ys in rings["ys"]]
        return rings.assign(area=rings["area"] * strip_m, key=rows[key].iloc[0])

    rings = islands.groupBy(key).applyInPandas(run, f"key {kind}, part long, area double, xs array<double>, ys array<double>")
    ring = F.struct((-F.col("area")).alias("order"), F.zip_with("xs", "ys", point).alias("ring"))
    parts = rings.groupBy("key", "part").agg(F.sort_array(F.collect_list(ring))["ring"].alias("rings"), F.sum("area").alias("area"))
    whole = parts.groupBy("key").agg(F.sort_array(F.collect_list(F.struct("part", "rings")))["rings"].alias("the_geom_monitored"), F.sum("area").alias("area_m2"))
    return whole.withColumnRenamed("key", key)
