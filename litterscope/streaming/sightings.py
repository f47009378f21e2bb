"""Streaming jobs over the sighting table.

Repeated sightings are removed with a streaming ``dropDuplicates`` on the id,
whose keys live in the state store, so a copy arriving in a later micro-batch
(even days later) yields nothing.  There is no watermark: late rows are never
dropped, at the price of keeping every seen id in state.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.functions.joins import cut_lineage
from litterscope.operators.admin import admin_labels
from litterscope.session import scratch_path
from litterscope.sources.tables import load_tables
from litterscope.streaming.batches import BatchFolders, run_available, stream_table


def label_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Administrative labels of every distinct sighting, computed micro-batch by micro-batch."""
    t = load_tables(spark, root)
    sink = BatchFolders(spark, f"{work}/labels")

    def handle(batch: DataFrame, batch_id: int) -> None:
        # Several joins read the points; the stream's state should be asked only once.
        pts = cut_lineage(batch.select("id", F.col("the_geom.x").alias("px"), F.col("the_geom.y").alias("py")))
        labels = admin_labels(pts, t.municipality, t.department, t.admin_state, t.country)
        sink.write(batch_id, labels.select("id", "municipality_code", "department_code", "state_code", "country_code"))

    stream = stream_table(spark, root, "trash").dropDuplicates(["id"])
    run_available(stream, handle, f"{work}/checkpoint")
    return sink.read().drop("batch")


def campaign_count_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Running distinct-sighting count per campaign, kept as streaming aggregation state."""
    sink = BatchFolders(spark, f"{work}/counts")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, batch)

    stream = (
        stream_table(spark, root, "trash")
        .dropDuplicates(["id"])
        .where(F.col("id_ref_campaign_fk").isNotNull())
        .groupBy(F.col("id_ref_campaign_fk").alias("campaign_id"))
        .agg(F.count(F.lit(1)).alias("n_sightings"))
    )
    q = (
        stream.writeStream.outputMode("update")
        .foreachBatch(handle)
        .option("checkpointLocation", f"{work}/checkpoint")
        .trigger(availableNow=True)
        .start()
    )
    q.awaitTermination()
    # Counts only grow, so the latest update of a campaign is its largest.
    return sink.read().groupBy("campaign_id").agg(F.max("n_sightings").alias("n_sightings"))


def daily_count_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    """Distinct sightings and campaigns per calendar day of the sighting time."""
    sink = BatchFolders(spark, f"{work}/sightings")

    def handle(batch: DataFrame, batch_id: int) -> None:
        sink.write(batch_id, batch.select("id", F.to_date("time").alias("day"), "id_ref_campaign_fk"))

    stream = stream_table(spark, root, "trash").dropDuplicates(["id"])
    run_available(stream, handle, f"{work}/checkpoint")
    rows = sink.read()
    return rows.groupBy("day").agg(
        F.countDistinct("id").alias("n_sightings"), F.countDistinct("id_ref_campaign_fk").alias("n_campaigns")
    )


def stream_sighting_admin_labels(spark: SparkSession, root: str) -> DataFrame:
    """Labels of sightings as they arrive on a stream."""
    return label_stream(spark, root, scratch_path(spark, "stream-labels"))


def stream_campaign_trash_counts(spark: SparkSession, root: str) -> DataFrame:
    """Running count of distinct sightings per campaign over the sighting stream."""
    return campaign_count_stream(spark, root, scratch_path(spark, "stream-counts"))


def stream_daily_sighting_counts(spark: SparkSession, root: str) -> DataFrame:
    """Daily sighting counts by event time over the sighting stream."""
    return daily_count_stream(spark, root, scratch_path(spark, "stream-daily"))
