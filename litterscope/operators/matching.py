"""Match campaigns to rivers and fixes and sightings to segments.

1. Every located fix votes for the river of its nearest segment (any river,
   no distance limit).  The river with most votes wins the campaign.
2. Fixes move to the closest point of the nearest segment of that river and
   are kept when they moved strictly less than ``max_snap_m``.
3. Sightings of matched campaigns go to the nearest segment of the
   campaign's river, from their own position, with no distance limit.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litterscope.functions.geometry import explode_edges
from litterscope.operators.spatial import nearest_targets
from litterscope.operators.tracks import simplified_tracks
from litterscope.operators.campaigns import litter_density

# A segment without river votes as this key so that null ranks after every id.
_NULL_RIVER = "_null_river"


def segment_edges(segment: DataFrame) -> DataFrame:
    """Edges of every segment line: ``segment_id, river_id, part, edge, ax, ay, bx, by``."""
    seg = segment.select(F.col("id").alias("segment_id"), F.col("id_ref_river_fk").alias("river_id"), "the_geom")
    return explode_edges(seg, "the_geom", ["segment_id", "river_id"])


def nearest_segment_any_river(fixes: DataFrame, segment: DataFrame, cell: float = 500.0) -> DataFrame:
    """Per located fix: nearest segment of any river (ties lowest id), its river and the distance."""
    pts = fixes.select("id", F.col("x").alias("px"), F.col("y").alias("py"))
    edges = segment_edges(segment)
    near = nearest_targets(pts, edges, pid=["id"], tid=["segment_id", "river_id"], cell=cell)
    return near.select("id", "segment_id", "river_id", "distance")


def dominant_river(fixes: DataFrame, nearest: DataFrame) -> DataFrame:
    """Per campaign: the river voted by most of its fixes (ties lowest id, null after ids)."""
    votes = (
        fixes.select("id", "id_ref_campaign_fk")
        .join(nearest.select("id", "river_id"), "id")
        .groupBy("id_ref_campaign_fk", "river_id")
        .agg(F.count(F.lit(1)).alias("votes"))
    )
    w = Window.partitionBy("id_ref_campaign_fk").orderBy(F.col("votes").desc(), F.col("river_id").asc_nulls_last())
    wt = Window.partitionBy("id_ref_campaign_fk")
    ranked = votes.withColumn("_r", F.row_number().over(w)).withColumn("n_fixes", F.sum("votes").over(wt))
    return ranked.where(F.col("_r") == 1).select(
        F.col("id_ref_campaign_fk").alias("campaign_id"), "river_id", "votes", "n_fixes"
    )


def snap_fixes(fixes: DataFrame, chosen: DataFrame, segment: DataFrame, max_snap_m: float = 500.0) -> DataFrame:
    """Snapped fixes: closest point on the nearest segment of the campaign's river, if < ``max_snap_m``."""
    matched = chosen.where(F.col("river_id").isNotNull()).select(
        F.col("campaign_id").alias("id_ref_campaign_fk"), "river_id"
    )
    pts = fixes.select("id", "id_ref_campaign_fk", "time", F.col("x").alias("px"), F.col("y").alias("py")).join(
        matched, "id_ref_campaign_fk"
    )
    edges = segment_edges(segment).where(F.col("river_id").isNotNull())
    near = nearest_targets(
        pts.select("id", "river_id", "px", "py"),
        edges,
        pid=["id"],
        tid=["segment_id"],
        keys=["river_id"],
        max_distance=max_snap_m,
        strict=True,
    )
    return pts.join(near, "id").select(
        F.col("id").alias("id_ref_trajectory_point_fk"),
        "id_ref_campaign_fk",
        F.col("segment_id").alias("id_ref_segment_fk"),
        F.col("river_id").alias("id_ref_river_fk"),
        F.col("cx").alias("x"),
        F.col("cy").alias("y"),
        "time",
    )


def campaign_river_tracks(snapped: DataFrame, tolerance: float = 1.0) -> DataFrame:
    """Per matched campaign: simplified line through its snapped positions and its length."""
    pts = snapped.select(
        "id_ref_campaign_fk", "id_ref_river_fk", F.col("id_ref_trajectory_point_fk").alias("id"), "time", "x", "y"
    )
    t = simplified_tracks(pts, ["id_ref_campaign_fk", "id_ref_river_fk"], tolerance)
    return t.select("id_ref_campaign_fk", "id_ref_river_fk", "the_geom", F.col("length").alias("distance"))


def assign_trash(trash: DataFrame, campaign_river: DataFrame, segment: DataFrame, cell: float = 500.0) -> DataFrame:
    """Sightings of matched campaigns on the nearest segment of the campaign's river.

    A sighting without geometry goes to the river's lowest segment id.
    """
    sights = (
        trash.select("id", "id_ref_campaign_fk", F.col("the_geom.x").alias("x"), F.col("the_geom.y").alias("y"))
        .dropDuplicates(["id"])
        .join(campaign_river.select("id_ref_campaign_fk", F.col("id_ref_river_fk").alias("river_id")), "id_ref_campaign_fk")
    )
    located = sights.where(F.col("x").isNotNull() & F.col("y").isNotNull())
    edges = segment_edges(segment).where(F.col("river_id").isNotNull())
    near = nearest_targets(
        located.select("id", "river_id", F.col("x").alias("px"), F.col("y").alias("py")),
        edges,
        pid=["id"],
        tid=["segment_id"],
        keys=["river_id"],
        cell=cell,
    )
    lowest = segment.where(F.col("id_ref_river_fk").isNotNull()).groupBy(F.col("id_ref_river_fk").alias("river_id")).agg(
        F.min("id").alias("_lowest")
    )
    unlocated = sights.where(F.col("x").isNull() | F.col("y").isNull()).join(lowest, "river_id").select(
        "id", F.col("_lowest").alias("segment_id")
    )
    seg_of = near.select("id", "segment_id").unionByName(unlocated)
    return sights.join(seg_of, "id").select(
        F.col("id").alias("id_ref_trash_fk"),
        "id_ref_campaign_fk",
        F.col("segment_id").alias("id_ref_segment_fk"),
        F.col("river_id").alias("id_ref_river_fk"),
        "x",
        "y",
    )


def campaign_river_metrics(tracks: DataFrame, trash_river: DataFrame) -> DataFrame:
    """Add the assigned sighting count (0 when none) and litter per km of the matched track."""
    counts = trash_river.groupBy("id_ref_campaign_fk").agg(F.countDistinct("id_ref_trash_fk").alias("trash_count"))
    out = tracks.join(counts, "id_ref_campaign_fk", "left").withColumn(
        "trash_count", F.coalesce(F.col("trash_count"), F.lit(0)).cast("long")
    )
    return out.withColumn("trash_per_km", litter_density("trash_count", "distance")).select(
        "id_ref_campaign_fk", "id_ref_river_fk", "the_geom", "distance", "trash_count", "trash_per_km"
    )
