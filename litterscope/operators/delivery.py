"""Repairs of delivered rows: what can't be used is set aside, what lacks a position gets one."""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from litterscope.functions.ordering import epoch_micros
from litterscope.operators.spatial import point_in_polygons
from litterscope.operators.staging import locate_fixes


def with_faults(rows: DataFrame, places: DataFrame, campaign: DataFrame, country: DataFrame, needs_position: bool) -> DataFrame:
    """Each row with ``reasons``, the faults that make it unusable; empty for a sound row.

    ``places`` holds the rows' positions as ``id, px, py``, null where there is none.
    """
    known = campaign.select(F.col("id").alias("id_ref_campaign_fk"), F.lit(True).alias("_known"))
    inside = point_in_polygons(places, country, pid=["id"], poly_id="code")
    joined = rows.join(places, "id").join(inside, "id", "left").join(known, "id_ref_campaign_fk", "left")
    placed = F.col("px").isNotNull() & F.col("py").isNotNull()
    faults = {"no_campaign": F.col("_known").isNull(), "no_time": F.col("time").isNull(), "outside": placed & F.col("code").isNull()}
    if needs_position:
        faults["no_position"] = ~placed
    return joined.select(*rows.columns, F.array_compact(F.array(*[F.when(found, name) for name, found in faults.items()])).alias("reasons"))


def checked_fixes(points: DataFrame, campaign: DataFrame, country: DataFrame) -> DataFrame:
    """Each distinct fix with the ``reasons`` why it is unusable."""
    once = points.dropDuplicates(["id"])
    places = locate_fixes(once).select("id", F.col("x").alias("px"), F.col("y").alias("py"))
    return with_faults(once, places, campaign, country, needs_position=True)


def checked_sightings(trash: DataFrame, campaign: DataFrame, country: DataFrame) -> DataFrame:
    """Each distinct sighting with the ``reasons`` why it is unusable; one without a position still counts."""
    once = trash.dropDuplicates(["id"])
    places = once.select("id", F.col("the_geom.x").alias("px"), F.col("the_geom.y").alias("py"))
    return with_faults(once, places, campaign, country, needs_position=False)


def _between(at: Column, before: Column, after: Column, axis: str) -> Column:
    share = F.when(after["at"] == before["at"], 0.0).otherwise((at - before["at"]) / (after["at"] - before["at"]))
    return before[axis] + share * (after[axis] - before[axis])


def positions_by_time(trash: DataFrame, points: DataFrame, slot_s: int = 3600) -> DataFrame:
    """``id, x, y, gap_s`` of each sighting without a position: where its campaign was at that moment.

    The place lies between the last fix at or before the sighting and the first
    at or after it, in proportion to time; of fixes at one time the lowest id
    counts.  All are null where either fix is missing.  Fixes are searched
    within slots of ``slot_s`` seconds, and only each slot's first and last fix
    serve the others, so a long campaign is spread over many tasks.
    """
    lost = trash.where("the_geom.x IS NULL OR the_geom.y IS NULL").dropDuplicates(["id"]).select("id", F.col("id_ref_campaign_fk").alias("campaign"), epoch_micros("time").alias("at"))
    asked = lost.where("campaign IS NOT NULL AND at IS NOT NULL")
    slot = F.floor(F.col("at") / (slot_s * 1_000_000)).alias("slot")
    fixes = (
        locate_fixes(points.where("time IS NOT NULL").withColumnRenamed("id_ref_campaign_fk", "campaign"))
        .where("x IS NOT NULL")
        .join(asked.select("campaign").distinct(), "campaign", "left_semi")
        .groupBy("campaign", epoch_micros("time").alias("at"))
        .agg(F.min(F.struct("id", "x", "y")).alias("fix"))
        .select("campaign", slot, "at", F.struct("at", "fix.x", "fix.y").alias("fix"))
    )
    fix_type = fixes.schema["fix"].dataType
    rows = fixes.select("campaign", "slot", "at", "fix", F.lit(None).cast("long").alias("id")).unionByName(
        asked.select("campaign", slot, "at", F.lit(None).cast(fix_type).alias("fix"), "id")
    )
    # Rows of one time see each other in both directions.
    here = Window.partitionBy("campaign", "slot").orderBy("at")
    upto, onward = here.rangeBetween(Window.unboundedPreceding, 0), here.rangeBetween(0, Window.unboundedFollowing)
    near = rows.select(
        "id", "campaign", "slot", "at", F.last("fix", ignorenulls=True).over(upto).alias("before"), F.first("fix", ignorenulls=True).over(onward).alias("after")
    ).where("id IS NOT NULL")
    ends = rows.groupBy("campaign", "slot").agg(F.min("fix").alias("first"), F.max("fix").alias("last"))
    slots = Window.partitionBy("campaign").orderBy("slot")
    carried = ends.select(
        "campaign", "slot",
        F.last("last", ignorenulls=True).over(slots.rowsBetween(Window.unboundedPreceding, -1)).alias("earlier"),
        F.first("first", ignorenulls=True).over(slots.rowsBetween(1, Window.unboundedFollowing)).alias("later"),
    )
    both = near.join(carried, ["campaign", "slot"]).select("id", "at", F.coalesce("before", "earlier").alias("b"), F.coalesce("after", "later").alias("a"))
    found = both.where("b IS NOT NULL AND a IS NOT NULL").select(
        "id", *[_between(F.col("at"), F.col("b"), F.col("a"), axis).alias(axis) for axis in "xy"], ((F.col("a.at") - F.col("b.at")) / 1e6).alias("gap_s")
    )
    return lost.select("id").join(found, "id", "left")


def with_derived_positions(trash: DataFrame, found: DataFrame) -> DataFrame:
    """Each distinct sighting, those in ``found`` at the position found for them; ``derived`` marks these."""
    once = trash.dropDuplicates(["id"]).join(found.select("id", "x", "y"), "id", "left")
    place = F.when(F.col("x").isNotNull(), F.struct("x", "y")).otherwise(F.col("the_geom"))
    return once.withColumn("the_geom", place).withColumn("derived", F.col("x").isNotNull()).drop("x", "y")
