"""Step metrics of GPS fixes maintained while fixes arrive, late ones included.

Every micro-batch stores its new distinct located fixes, then recomputes the
step metrics of the campaigns it touched over all of their fixes seen so far,
writing them under the batch id.  The metrics of a campaign are those of the
latest batch that touched it, so a late fix correctly changes its successor.
State is the fix store plus the stream checkpoint; a replayed batch rewrites
exactly its own folders.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.operators.staging import locate_fixes, step_metrics
from litterscope.session import scratch_path
from litterscope.streaming.batches import BatchFolders, run_available, stream_table

_FIX_COLUMNS = ["id", "id_ref_campaign_fk", "x", "y", "time", "speed"]


def fix_metrics_stream(spark: SparkSession, root: str, work: str) -> DataFrame:
    fixes = BatchFolders(spark, f"{work}/fixes")
    metrics = BatchFolders(spark, f"{work}/metrics")

    def handle(batch: DataFrame, batch_id: int) -> None:
        located = locate_fixes(batch.where(F.col("id_ref_campaign_fk").isNotNull())).where(F.col("x").isNotNull())
        fresh = located.select(*_FIX_COLUMNS).dropDuplicates(["id"])
        seen = fixes.read(before=batch_id)
        if seen is not None:
            fresh = fresh.join(seen.select("id"), "id", "left_anti")
        fixes.write(batch_id, fresh)
        new = fixes.read().where(F.col("batch") == batch_id).drop("batch")
        touched = new.select("id_ref_campaign_fk").distinct()
        everything = fixes.read().drop("batch").join(touched, "id_ref_campaign_fk", "left_semi")
        m = step_metrics(everything).select("id", "id_ref_campaign_fk", "distance", "time_diff_s", "speed")
        metrics.write(batch_id, m)

    stream = stream_table(spark, root, "trajectory_point")
    run_available(stream, handle, f"{work}/checkpoint")
    all_m = metrics.read()
    last = all_m.groupBy("id_ref_campaign_fk").agg(F.max("batch").alias("batch"))
    latest = all_m.join(last, ["id_ref_campaign_fk", "batch"], "left_semi")
    return latest.select("id", "id_ref_campaign_fk", "distance", "time_diff_s", "speed")


def stream_fix_step_metrics(spark: SparkSession, root: str) -> DataFrame:
    """Step distance, time gap and speed of fixes maintained over the fix stream."""
    return fix_metrics_stream(spark, root, scratch_path(spark, "stream-fixes"))
