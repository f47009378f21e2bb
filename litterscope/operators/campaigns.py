"""Per-campaign summary metrics: time span, endpoints, distance, speed, litter density."""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from litterscope.operators.staging import restrict_to_batch, seconds_between


def litter_density(count: str, metres: str):
    """Items per kilometre; null when either input is null or the length is zero."""
    return F.when(F.col(metres) != 0, F.col(count) / (F.col(metres) / F.lit(1000.0)))


CAMPAIGN_COLUMNS = [
    "id",
    "locomotion",
    "isaidriven",
    "remark",
    "id_ref_user_fk",
    "riverside",
    "id_ref_model_fk",
    "start_date",
    "end_date",
    "duration_s",
    "start_x",
    "start_y",
    "end_x",
    "end_y",
    "distance",
    "avg_speed",
    "trash_count",
    "trash_per_km",
    "createdon",
]


def campaign_summary(
    campaign: DataFrame,
    raw_points: DataFrame,
    published_points: DataFrame,
    trash: DataFrame,
    batch: DataFrame,
    run_ts: dt.datetime | None = None,
) -> DataFrame:
    """One row per batch campaign, even one without fixes.

    Time bounds come from all its fixes, located or not; endpoints are the
    located fixes at those times (lowest id on ties); distance and mean speed
    use steps longer than 0; the litter count uses distinct sighting ids.
    """
    camps = campaign.join(batch.select(F.col("campaign_id").alias("id")), "id", "left_semi")
    bounds = (
        restrict_to_batch(raw_points, batch)
        .groupBy("id_ref_campaign_fk")
        .agg(F.min("time").alias("start_date"), F.max("time").alias("end_date"))
    )
    moving = F.col("distance") > 0
    timed = F.col("time").isNotNull()
    # The first and last located fix are found while aggregating, so fixes are never joined to their campaign.
    point_aggs = published_points.groupBy("id_ref_campaign_fk").agg(
        F.min(F.when(timed, F.struct("time", "id", "x", "y"))).alias("s"),
        F.max(F.when(timed, F.struct("time", (-F.col("id")).alias("id"), "x", "y"))).alias("e"),
        F.sum(F.when(moving, F.col("distance"))).alias("distance"),
        F.avg(F.when(moving, F.col("speed"))).alias("avg_speed"),
    )
    counts = (
        restrict_to_batch(trash, batch)
        .groupBy("id_ref_campaign_fk")
        .agg(F.countDistinct("id").alias("trash_count"))
    )
    out = (
        camps.join(bounds.withColumnRenamed("id_ref_campaign_fk", "id"), "id", "left")
        .join(point_aggs.withColumnRenamed("id_ref_campaign_fk", "id"), "id", "left")
        .join(counts.withColumnRenamed("id_ref_campaign_fk", "id"), "id", "left")
    )
    ts = F.lit(run_ts).cast("timestamp_ntz") if run_ts is not None else F.localtimestamp()
    out = out.select(
        "*",
        seconds_between("start_date", "end_date").alias("duration_s"),
        *[F.when(F.col("s.time") == F.col("start_date"), F.col(f"s.{axis}")).alias(f"start_{axis}") for axis in "xy"],
        *[F.when(F.col("e.time") == F.col("end_date"), F.col(f"e.{axis}")).alias(f"end_{axis}") for axis in "xy"],
        litter_density("trash_count", "distance").alias("trash_per_km"),
        F.when(F.col("trash_count").isNotNull(), ts).otherwise(F.col("createdon")).alias("_createdon"),
    )
    return out.drop("createdon").withColumnRenamed("_createdon", "createdon").select(*CAMPAIGN_COLUMNS)


def with_media(summary: DataFrame, campaign: DataFrame) -> DataFrame:
    """Add the straight distance from start to end, and where each campaign's media are kept."""
    apart = F.hypot(F.col("end_x") - F.col("start_x"), F.col("end_y") - F.col("start_y"))
    return summary.withColumn("distance_start_end", apart).join(campaign.select("id", "container_url", "blob_name"), "id", "left")


def top_campaigns_by_density(summary: DataFrame, n: int = 20) -> DataFrame:
    """The ``n`` campaigns with the highest litter per kilometre travelled (ties: lowest id)."""
    ranked = summary.where(F.col("trash_per_km").isNotNull()).select(
        F.col("id").alias("campaign_id"), "distance", "trash_count", "trash_per_km"
    )
    w = Window.orderBy(F.col("trash_per_km").desc(), F.col("campaign_id"))
    top = ranked.orderBy(F.col("trash_per_km").desc(), F.col("campaign_id")).limit(n)
    return top.select(F.row_number().over(w).cast("int").alias("rank"), "*")
