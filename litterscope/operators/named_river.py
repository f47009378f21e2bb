"""Projection of fixes and sightings onto the nearest river that has a name.

Each point is matched on its own (no campaign vote, no distance limit) to the
nearest edge of any named river line; ties go to the lowest river id, then the
lowest edge in part and vertex order.  Tracks and metrics are then keyed by
the river's exact name, so rivers that share a name share them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterscope.functions.geometry import explode_edges
from litterscope.operators.campaigns import litter_density
from litterscope.operators.coverage import monitored_length
from litterscope.operators.spatial import nearest_targets
from litterscope.operators.tracks import raw_tracks


def named_river_edges(river: DataFrame) -> DataFrame:
    r = river.where(F.col("name").isNotNull()).select(F.col("id").alias("river_id"), "the_geom")
    return explode_edges(r, "the_geom", ["river_id"])


def project_on_named_river(points: DataFrame, river: DataFrame, cell: float = 1000.0) -> DataFrame:
    """``id, river_id, closest_x, closest_y, distance, river_name, importance`` for points ``id, px, py``."""
    near = nearest_targets(points, named_river_edges(river), pid=["id"], tid=["river_id", "part", "edge"], cell=cell)
    names = river.select(F.col("id").alias("river_id"), F.col("name").alias("river_name"), "importance")
    return near.join(names, "river_id").select(
        "id", "river_id", "river_name", "importance", F.col("cx").alias("closest_x"), F.col("cy").alias("closest_y"), "distance"
    )


def named_tracks(projected_fixes: DataFrame) -> DataFrame:
    """Per campaign and river name: unsimplified line through the projections, its length and point count."""
    pts = projected_fixes.select(
        F.col("id_ref_campaign_fk").alias("campaign_id"), "river_name", "id", "time", F.col("closest_x").alias("x"), F.col("closest_y").alias("y")
    )
    lines = raw_tracks(pts, ["campaign_id", "river_name"])
    counts = pts.groupBy("campaign_id", "river_name").agg(F.count(F.lit(1)).alias("n_points"))
    return lines.join(counts, ["campaign_id", "river_name"]).select(
        "campaign_id", "river_name", "the_geom", F.col("length").alias("distance"), "n_points"
    )


def named_river_metrics(tracks: DataFrame, projected_trash: DataFrame, river: DataFrame, radius_m: float = 0.01) -> DataFrame:
    """Per river whose name has a track: length within ``radius_m`` of those tracks, sightings and density."""
    rivers = river.where(F.col("name").isNotNull()).select(F.col("id").alias("river_id"), F.col("name").alias("river_name"), "the_geom")
    with_tracks = rivers.join(tracks.select("river_name").distinct(), "river_name", "left_semi")
    named = tracks.select("river_name", F.col("campaign_id").alias("track_id"), "the_geom")
    covered = monitored_length(with_tracks, named, "river_name", radius_m, line="river_id")
    counts = projected_trash.groupBy("river_name").agg(F.countDistinct("id").alias("count_trash"))
    out = with_tracks.select("river_id", "river_name").join(covered, "river_id", "left").join(counts, "river_name", "left")
    return out.withColumn("trash_per_km", litter_density("count_trash", "distance_monitored")).select(
        "river_id", "river_name", "distance_monitored", "count_trash", "trash_per_km"
    )
