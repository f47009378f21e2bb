"""The older nightly job, run step by step with a run log.

Steps: select campaigns created since a date; step metrics of their fixes;
campaign summaries; projection of fixes and sightings onto named rivers;
per-name tracks; per-name river metrics; distance to the sea.  Each step's
result is written under a folder of the run's own, and one log row per step
records start, finish, elapsed seconds and status ('OK', 'WARNING' for no rows,
'ERROR', or 'SKIPPED' when a step that it reads from failed).  The log keeps
the rows of earlier runs.
"""

from __future__ import annotations

import datetime as dt
import logging
import time
import uuid

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import DoubleType, LongType, StringType, StructField, StructType, TimestampNTZType

from litterscope.operators import campaigns, named_river, staging
from litterscope.plans import jobs, sea_routes
from litterscope.plans.pipeline import DEFAULT_RUN_TS
from litterscope.session import scratch_path
from litterscope.sources.tables import load_tables

_log = logging.getLogger(__name__)

RUN_LOG = StructType(
    [
        StructField("step", StringType()),
        StructField("started", TimestampNTZType()),
        StructField("finished", TimestampNTZType()),
        StructField("elapsed_s", DoubleType()),
        StructField("rows", LongType()),
        StructField("status", StringType()),
    ]
)


def nightly_refresh(spark: SparkSession, root: str, since: dt.datetime, department: str, out: str) -> DataFrame:
    """Run all steps into a new folder under ``out``; returns the log of all runs so far."""
    t = load_tables(spark, root)
    batch = t.campaign.where(F.col("createdon") >= F.lit(since).cast("timestamp_ntz")).select(F.col("id").alias("campaign_id"))
    fixes_in = t.replace(trajectory_point=staging.restrict_to_batch(t.trajectory_point, batch))
    trash_in = t.replace(trash=staging.restrict_to_batch(t.trash, batch))
    log, failed = [], set()
    run = f"{out}/run-{uuid.uuid4().hex[:12]}"

    def step(name: str, build, *needs: str):
        started = dt.datetime.now()
        if failed.intersection(needs):
            failed.add(name)
            log.append((name, started, started, 0.0, None, "SKIPPED"))
            return
        t0 = time.time()
        try:
            df = build()
            df.write.mode("errorifexists").parquet(f"{run}/{name}")
            n = spark.read.parquet(f"{run}/{name}").count()
            status = "OK" if n > 0 else "WARNING"
        except Exception:
            _log.exception("step %s failed", name)
            n, status = None, "ERROR"
            failed.add(name)
        log.append((name, started, dt.datetime.now(), time.time() - t0, n, status))

    fixes = staging.published_fixes(t.trajectory_point, batch)
    step("trajectory_point", lambda: fixes)
    step(
        "campaign",
        lambda: campaigns.with_media(
            campaigns.campaign_summary(
                t.campaign, t.trajectory_point, spark.read.parquet(f"{run}/trajectory_point"), t.trash, batch, DEFAULT_RUN_TS
            ),
            t.campaign,
        ),
        "trajectory_point",
    )
    step("trajectory_point_named_river", lambda: jobs._projected_fixes(fixes_in))
    step("trash_named_river", lambda: jobs._projected_trash(trash_in))
    step(
        "campaign_named_river",
        lambda: named_river.named_tracks(spark.read.parquet(f"{run}/trajectory_point_named_river")),
        "trajectory_point_named_river",
    )
    step(
        "named_river_metrics",
        lambda: named_river.named_river_metrics(
            spark.read.parquet(f"{run}/campaign_named_river"), spark.read.parquet(f"{run}/trash_named_river"), t.river
        ),
        "campaign_named_river",
        "trash_named_river",
    )
    step("distance_to_sea", lambda: sea_routes.distance_to_sea(spark, root, department))
    runs = spark.createDataFrame(log, RUN_LOG)
    runs.write.mode("append").parquet(f"{out}/_run_log")
    return spark.read.parquet(f"{out}/_run_log")


def legacy_nightly_refresh(spark: SparkSession, root: str) -> DataFrame:
    """The older nightly job over campaigns created since 2026-01-01; returns its run log."""
    return nightly_refresh(spark, root, dt.datetime(2026, 1, 1), sea_routes.DEFAULT_DEPARTMENT, scratch_path(spark, "nightly"))
