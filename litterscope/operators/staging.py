"""Batch selection, fix positions and per-step metrics.

A *batch* is a one-column DataFrame ``campaign_id`` of the campaigns a run
processes.  Every staged table is restricted to it with a semi join, which
Spark turns into a runtime filter on the fact scans.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from litterscope.functions.geometry import lambert_forward, lambert_inverse
from litterscope.functions.ordering import lag_in_order, sort_key, time_id_bucket, epoch_micros


def unprocessed_campaigns(campaign: DataFrame) -> DataFrame:
    """Ids of campaigns whose ``has_been_computed`` flag is null."""
    return campaign.where(F.col("has_been_computed").isNull()).select(F.col("id").alias("campaign_id"))


def all_campaigns(campaign: DataFrame) -> DataFrame:
    return campaign.select(F.col("id").alias("campaign_id"))


def restrict_to_batch(df: DataFrame, batch: DataFrame, key: str = "id_ref_campaign_fk") -> DataFrame:
    """Rows of ``df`` whose ``key`` is a batch campaign."""
    return df.join(batch.select(F.col("campaign_id").alias(key)).distinct(), key, "left_semi")


def locate_fixes(points: DataFrame) -> DataFrame:
    """Every fix with its planar position and WGS84 coordinates.

    The geometry wins when present (lat/lon are recomputed from it); otherwise
    the position is projected from lon/lat when both are set.  ``source`` tells
    which: 'geometry', 'gps' or 'none'.
    """
    gx, gy = F.col("the_geom.x"), F.col("the_geom.y")
    has_geom = F.col("the_geom").isNotNull() & gx.isNotNull() & gy.isNotNull()
    has_gps = F.col("lat").isNotNull() & F.col("lon").isNotNull()
    fx, fy = lambert_forward(F.col("lon"), F.col("lat"))
    ilon, ilat = lambert_inverse(gx, gy)
    return points.select(
        "*",
        F.when(has_geom, "geometry").when(has_gps, "gps").otherwise("none").alias("source"),
        F.when(has_geom, gx).when(has_gps, fx).alias("x"),
        F.when(has_geom, gy).when(has_gps, fy).alias("y"),
        F.coalesce(ilat, "lat").alias("_lat"),
        F.coalesce(ilon, "lon").alias("_lon"),
    ).drop("lat", "lon").withColumnRenamed("_lat", "lat").withColumnRenamed("_lon", "lon")


def staged_fixes(points: DataFrame, batch: DataFrame | None = None) -> DataFrame:
    """Distinct located fixes (of the batch, when given) with a non-null campaign."""
    pts = points.where(F.col("id_ref_campaign_fk").isNotNull())
    if batch is not None:
        pts = restrict_to_batch(pts, batch)
    located = locate_fixes(pts).where(F.col("x").isNotNull())
    return located.dropDuplicates(["id"])


def step_metrics(fixes: DataFrame, bucket_seconds: int = 3600) -> DataFrame:
    """Add ``distance``, ``time_diff_s`` and the filled ``speed`` to located fixes.

    Order within a campaign is time ascending, null times last, then id.
    distance: planar distance to the previous fix (null for the first);
    time_diff_s: seconds since it (null when either time is null); speed: the
    given one, else 3.6 * distance / time_diff_s when both are positive.
    """
    b = fixes.withColumn("_b", time_id_bucket("time", "id", bucket_seconds))
    lagged = lag_in_order(b, ["id_ref_campaign_fk"], "_b", sort_key("time", "id"), ["x", "y", "time"])
    dist = F.when(F.col("prev_x").isNotNull(), F.sqrt((F.col("x") - F.col("prev_x")) ** 2 + (F.col("y") - F.col("prev_y")) ** 2))
    dt = F.expr("timestampdiff(MICROSECOND, prev_time, time)") / F.lit(1e6)
    out = lagged.withColumn("distance", dist).withColumn("time_diff_s", dt)
    derived = F.when((F.col("distance") > 0) & (F.col("time_diff_s") > 0), F.lit(3.6) * F.col("distance") / F.col("time_diff_s"))
    return out.withColumn("speed", F.coalesce(F.col("speed"), derived)).drop("_b", "prev_x", "prev_y", "prev_time")


PUBLISHED_FIX_COLUMNS = [
    "id",
    "id_ref_campaign_fk",
    "x",
    "y",
    "lat",
    "lon",
    "elevation",
    "time",
    "speed",
    "distance",
    "time_diff_s",
    "createdon",
]


def published_fixes(points: DataFrame, batch: DataFrame | None) -> DataFrame:
    """Located fixes of the batch with their step metrics, in the published layout."""
    return step_metrics(staged_fixes(points, batch)).select(*PUBLISHED_FIX_COLUMNS)


def reproject_fixes(points: DataFrame) -> DataFrame:
    """Per distinct fix id: both coordinate pairs and where the position came from."""
    loc = locate_fixes(points.dropDuplicates(["id"]))
    return loc.select("id", "source", "x", "y", "lon", "lat").select(
        "id",
        "source",
        "x",
        "y",
        F.when(F.col("source") == "none", None).otherwise(F.col("lon")).alias("lon"),
        F.when(F.col("source") == "none", None).otherwise(F.col("lat")).alias("lat"),
    )


def seconds_between(start: str, end: str):
    return F.expr(f"timestampdiff(MICROSECOND, `{start}`, `{end}`)") / F.lit(1e6)


__all__ = [
    "unprocessed_campaigns",
    "all_campaigns",
    "restrict_to_batch",
    "locate_fixes",
    "staged_fixes",
    "step_metrics",
    "published_fixes",
    "reproject_fixes",
    "seconds_between",
    "epoch_micros",
]
