"""Ordered track lines through fixes, simplified, and their lengths."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterscope.functions.geometry import line_length
from litterscope.functions.joins import cut_lineage
from litterscope.functions.ordering import dense_sequence, epoch_micros, sort_key, time_id_bucket
from litterscope.functions.simplify import simplify_lines, simplify_vertices


def ordered_vertices(points: DataFrame, keys: Sequence[str], time_col: str = "time", id_col: str = "id") -> DataFrame:
    """``keys + [seq, x, y]``: positions numbered in (time, nulls last, id) order per line."""
    keys = list(keys)
    b = points.select(*keys, time_col, id_col, "x", "y").withColumn("_b", time_id_bucket(time_col, id_col))
    seq = dense_sequence(b, keys, "_b", sort_key(time_col, id_col))
    return seq.select(*keys, "seq", "x", "y")


def assemble_lines(vertices: DataFrame, keys: Sequence[str]) -> DataFrame:
    """One row per line: ``keys + [the_geom, n_vertices, length]`` from ``keys + [seq, x, y]``."""
    keys = list(keys)
    lines = vertices.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct("seq", "x", "y"))).alias("_v"))
    return _measured(lines.select(*keys, F.transform("_v", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("line")), keys)


def _measured(lines: DataFrame, keys: Sequence[str]) -> DataFrame:
    return lines.select(*keys, F.array("line").alias("the_geom")).select(
        *keys, "the_geom", F.size(F.col("the_geom")[0]).alias("n_vertices"), line_length(F.col("the_geom")).alias("length")
    )


def simplified_tracks(
    points: DataFrame, keys: Sequence[str], tolerance: float = 1.0, max_local: int = 200_000
) -> DataFrame:
    """Douglas-Peucker-simplified line per ``keys`` group through its positions in time order."""
    keys = list(keys)
    points = points.select(*keys, "time", "id", "x", "y")
    sizes = points.groupBy(*keys).agg(F.count("*").alias("n"))
    long = cut_lineage(sizes.where(F.col("n") > max_local).select(*keys))
    some_long = not long.isEmpty()
    short = points.join(F.broadcast(long), keys, "left_anti") if some_long else points
    # Positions without a time come last.
    moment = F.coalesce(epoch_micros("time"), F.lit((1 << 63) - 1))
    lines = short.groupBy(*keys).agg(F.collect_list(F.struct(moment.alias("t"), F.col("id").alias("i"), "x", "y")).alias("line"))
    tracks = _measured(simplify_lines(lines, tolerance), keys)
    if some_long:
        verts = ordered_vertices(points.join(F.broadcast(long), keys, "left_semi"), keys)
        tracks = tracks.unionByName(assemble_lines(simplify_vertices(verts, keys, tolerance, max_local), keys))
    return tracks


def raw_tracks(points: DataFrame, keys: Sequence[str]) -> DataFrame:
    """Unsimplified line per ``keys`` group through its positions in time order."""
    lines = points.groupBy(*keys).agg(F.array_sort(F.collect_list(F.struct(sort_key("time", "id").alias("k"), "x", "y"))).alias("_v"))
    return _measured(lines.select(*keys, F.transform("_v", lambda p: F.struct(p["x"].alias("x"), p["y"].alias("y"))).alias("line")), keys)


def campaign_track(fixes: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Each campaign's simplified line through its located fixes."""
    t = simplified_tracks(fixes, ["id_ref_campaign_fk"], tolerance)
    return t.select(
        F.col("id_ref_campaign_fk").alias("campaign_id"),
        "the_geom",
        F.col("n_vertices").cast("int").alias("n_vertices"),
        "length",
    )
