"""Continuous pick-up of new campaigns: the campaign table read as a stream.

Each micro-batch enrols its null-flag campaigns and runs the incremental
refresh against the published store.  The micro-batch report is then read
from the store for the micro-batch's campaigns, so replaying a micro-batch
after a restart (when the refresh finds nothing pending) reports the same
rows and changes no published row.
"""

from __future__ import annotations

import datetime as dt

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.plans import refresh as rf
from litterscope.plans.pipeline import DEFAULT_RUN_TS, batch_report
from litterscope.plans.store import PublishedStore
from litterscope.session import scratch_path
from litterscope.sources.tables import load_tables
from litterscope.streaming.batches import BatchFolders, run_available, stream_table


def refresh_stream(spark: SparkSession, root: str, work: str, run_ts: dt.datetime = DEFAULT_RUN_TS, files_per_batch: int = 100) -> DataFrame:
    """Publish every new campaign of the stream; one report row per campaign, however often its row is delivered.

    Up to ``files_per_batch`` new files share a refresh, so a backlog doesn't cost one each.
    """
    t = load_tables(spark, root)
    store = PublishedStore(spark, f"{work}/store")
    reports = BatchFolders(spark, f"{work}/reports")

    def handle(batch: DataFrame, batch_id: int) -> None:
        camps = batch.dropDuplicates(["id"])
        ids = camps.where(F.col("has_been_computed").isNull()).select(F.col("id").alias("campaign_id"))
        if ids.limit(1).count() == 0:
            return
        rf.refresh(spark, t, store, run_ts, arrived=ids)
        report = batch_report(ids, store.read("trajectory_point_river"), store.read("campaign_river"), store.read("trash_river"))
        reports.write(batch_id, report)

    run_available(stream_table(spark, root, "campaign", files_per_batch), handle, f"{work}/checkpoint")
    out = reports.read()
    if out is None:
        return spark.createDataFrame([], "campaign_id string, river_id bigint, snapped_fixes bigint, assigned_sightings bigint")
    # A campaign delivered again is reported again; its last report counts.
    return out.groupBy("campaign_id").agg(F.max_by(F.struct("river_id", "snapped_fixes", "assigned_sightings"), "batch").alias("r")).select("campaign_id", "r.*")


def campaign_refresh_stream(spark: SparkSession, root: str) -> DataFrame:
    """Refresh the published tables per micro-batch of the campaign stream; the union of reports."""
    return refresh_stream(spark, root, scratch_path(spark, "stream-refresh"))
