"""Spark session helpers shared by jobs and tests."""

from __future__ import annotations

import os
import tempfile

from pyspark.sql import SparkSession


def local_session(cores: int = 8, shuffle_partitions: int = 8, app: str = "litterscope") -> SparkSession:
    """A local session configured like the production one, for tests and small runs."""
    builder = (
        SparkSession.builder.master(f"local[{cores}]")
        .appName(app)
        .config("spark.sql.shuffle.partitions", str(shuffle_partitions))
        .config("spark.ui.enabled", "false")
        .config("spark.ui.showConsoleProgress", "false")
        .config("spark.sql.session.timeZone", "UTC")
        .config("spark.sql.adaptive.enabled", "true")
        .config("spark.sql.adaptive.skewJoin.enabled", "true")
        .config("spark.sql.execution.arrow.pyspark.enabled", "true")
        .config("spark.driver.memory", "8g")
    )
    spark = builder.getOrCreate()
    configure(spark)
    return spark


def ship_package(spark: SparkSession) -> None:
    """Make this package importable on executors (pandas functions run there).

    The package folder is zipped once per Spark context and added with
    ``addPyFile``, so jobs work without installing the package on workers.
    """
    sc = spark.sparkContext
    if getattr(sc, "_litterscope_shipped", False):
        return
    import shutil

    pkg_dir = os.path.dirname(os.path.abspath(__file__))
    out_dir = tempfile.mkdtemp(prefix="litterscope-pkg-")
    archive = shutil.make_archive(
        os.path.join(out_dir, "litterscope"), "zip", root_dir=os.path.dirname(pkg_dir), base_dir=os.path.basename(pkg_dir)
    )
    sc.addPyFile(archive)
    sc._litterscope_shipped = True


def configure(spark: SparkSession) -> None:
    """Session settings every job relies on (idempotent)."""
    ship_package(spark)
    spark.conf.set("spark.sql.session.timeZone", "UTC")
    spark.conf.set("spark.sql.adaptive.enabled", "true")
    spark.conf.set("spark.sql.adaptive.skewJoin.enabled", "true")
    spark.conf.set("spark.sql.adaptive.coalescePartitions.enabled", "true")


def _private_checkpoints(spark: SparkSession) -> str:
    folder = tempfile.mkdtemp(prefix="litterscope-ckpt-")
    spark.sparkContext.setCheckpointDir(folder)
    return folder


def checkpoint_dir(spark: SparkSession) -> str:
    """The shared checkpoint folder named by ``spark.checkpoint.dir``.

    On a cluster this setting must point at shared storage and is read as is.
    Only a local session without it gets a private folder, once.
    """
    current = spark.conf.get("spark.checkpoint.dir", None)
    if not current:
        if not spark.sparkContext.master.startswith("local["):
            raise ValueError("set spark.checkpoint.dir to a folder that all executors share")
        own = spark.sparkContext._jsc.sc().getCheckpointDir()
        return own.get() if own.isDefined() else _private_checkpoints(spark)
    spark.sparkContext.setCheckpointDir(current)
    return current


def scratch_path(spark: SparkSession, name: str) -> str:
    """A fresh sub-folder of the shared checkpoint folder for written intermediate tables."""
    import uuid

    base = checkpoint_dir(spark)
    return os.path.join(base, f"{name}-{uuid.uuid4().hex[:12]}")
