"""River and segment litter metrics over all published link rows."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterscope.functions.joins import cut_lineage
from litterscope.operators.campaigns import litter_density
from litterscope.operators.coverage import monitored_length
from litterscope.operators.tracks import simplified_tracks

RIVER_COLUMNS = ["id", "name", "importance", "distance_monitored", "nb_campaign", "count_trash", "trash_per_km"]
SEGMENT_COLUMNS = [
    "id",
    "code",
    "id_ref_river_fk",
    "importance",
    "distance_monitored",
    "nb_campaign",
    "count_trash",
    "trash_per_km",
    "count_trash_river",
    "distance_monitored_river",
    "trash_per_km_river",
    "nb_campaign_river",
]


def river_metrics(
    river: DataFrame,
    snapped: DataFrame,
    campaign_river: DataFrame,
    trash_river: DataFrame,
    radius_m: float = 200.0,
) -> DataFrame:
    """Per river: monitored length, campaigns, distinct sightings and litter per monitored km.

    ``river`` may be restricted to the rivers being refreshed; the link tables
    hold every published campaign's rows, so the figures are cumulative.
    """
    lines = river.select(F.col("id").alias("river_id"), "the_geom")
    tracks = campaign_river.select(
        F.col("id_ref_river_fk").alias("river_id"), F.col("id_ref_campaign_fk").alias("track_id"), "the_geom"
    ).join(lines.select("river_id"), "river_id", "left_semi")
    covered = monitored_length(lines, tracks, "river_id", radius_m)
    own = lines.select(F.col("river_id").alias("id_ref_river_fk"))
    snapped = snapped.join(own, "id_ref_river_fk", "left_semi")
    trash_river = trash_river.join(own, "id_ref_river_fk", "left_semi")
    nb = snapped.groupBy(F.col("id_ref_river_fk").alias("river_id")).agg(
        F.countDistinct("id_ref_campaign_fk").alias("nb_campaign")
    )
    trash = trash_river.groupBy(F.col("id_ref_river_fk").alias("river_id")).agg(
        F.countDistinct("id_ref_trash_fk").alias("count_trash")
    )
    out = (
        river.select("id", "name", "importance")
        .join(covered.withColumnRenamed("river_id", "id"), "id", "left")
        .join(nb.withColumnRenamed("river_id", "id"), "id", "left")
        .join(trash.withColumnRenamed("river_id", "id"), "id", "left")
    )
    return out.withColumn("trash_per_km", litter_density("count_trash", "distance_monitored")).select(*RIVER_COLUMNS)


def segment_metrics(
    segment: DataFrame,
    snapped: DataFrame,
    trash_river: DataFrame,
    rivers: DataFrame,
    radius_m: float = 200.0,
    tolerance: float = 1.0,
) -> DataFrame:
    """Per segment: its own monitored length, campaigns, litter and density, plus its river's."""
    return with_river_figures(own_segment_metrics(segment, snapped, trash_river, radius_m, tolerance), rivers)


def own_segment_metrics(
    segment: DataFrame, snapped: DataFrame, trash_river: DataFrame, radius_m: float = 200.0, tolerance: float = 1.0
) -> DataFrame:
    """Per segment: its own monitored length, campaigns, litter and density.

    Tracks are built per (segment, campaign) from that segment's snapped fixes
    only.  A segment's litter count is null when it has no snapped fix.
    """
    seg_pts = snapped.join(segment.select(F.col("id").alias("id_ref_segment_fk")), "id_ref_segment_fk", "left_semi").select(
        "id_ref_segment_fk", "id_ref_campaign_fk", F.col("id_ref_trajectory_point_fk").alias("id"), "time", "x", "y"
    )
    tracks = simplified_tracks(seg_pts, ["id_ref_segment_fk", "id_ref_campaign_fk"], tolerance).select(
        F.col("id_ref_segment_fk").alias("segment_id"), F.col("id_ref_campaign_fk").alias("track_id"), "the_geom"
    )
    # The monitored length reads the tracks twice.
    tracks = cut_lineage(tracks)
    lines = segment.select(F.col("id").alias("segment_id"), "the_geom")
    covered = monitored_length(lines, tracks, "segment_id", radius_m)
    nb = seg_pts.groupBy(F.col("id_ref_segment_fk").alias("id")).agg(F.countDistinct("id_ref_campaign_fk").alias("nb_campaign"))
    trash = trash_river.groupBy(F.col("id_ref_segment_fk").alias("id")).agg(
        F.countDistinct("id_ref_trash_fk").alias("_count")
    )
    return (
        segment.select("id", "code", "id_ref_river_fk", "importance")
        .join(covered.withColumnRenamed("segment_id", "id"), "id", "left")
        .join(nb, "id", "left")
        .join(trash, "id", "left")
        .withColumn("count_trash", F.when(F.col("nb_campaign").isNotNull(), F.col("_count")))
        .withColumn("trash_per_km", litter_density("count_trash", "distance_monitored"))
    )


def with_river_figures(segments: DataFrame, rivers: DataFrame) -> DataFrame:
    """Add the figures of its river to each segment."""
    rv = rivers.select(
        F.col("id").alias("id_ref_river_fk"),
        F.col("count_trash").alias("count_trash_river"),
        F.col("distance_monitored").alias("distance_monitored_river"),
        F.col("trash_per_km").alias("trash_per_km_river"),
        F.col("nb_campaign").alias("nb_campaign_river"),
    )
    return segments.join(rv, "id_ref_river_fk", "left").select(*SEGMENT_COLUMNS)
