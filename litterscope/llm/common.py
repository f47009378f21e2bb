"""Helpers shared by the text operators: stored intermediates, skew-safe numbering, bounded samples."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litterscope.session import scratch_path, ship_package


def documents(spark: SparkSession, data_root: str) -> DataFrame:
    return spark.read.parquet(f"{data_root}/documents.parquet")


def stored(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` to the shared scratch folder and read it back.

    Later steps then read a table that survives lost executors instead of
    running the whole lineage again.
    """
    ship_package(df.sparkSession)
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)


def numbered(df: DataFrame, group: str, key: str, out: str, buckets: int = 1024) -> DataFrame:
    """Add ``out``: 0, 1, 2 ... without gaps within each ``group``.

    Rows are numbered inside hash buckets of ``key``; a prefix sum over the
    bucket counts (at most ``buckets`` per group) gives each bucket's start,
    so a group that holds most rows still spreads over many tasks.
    """
    dealt = df.withColumn("_bucket", F.pmod(F.xxhash64(key), F.lit(buckets)))
    before = Window.partitionBy(group).orderBy("_bucket").rowsBetween(Window.unboundedPreceding, -1)
    starts = (
        dealt.groupBy(group, "_bucket")
        .agg(F.count("*").alias("_n"))
        .select(group, "_bucket", F.coalesce(F.sum("_n").over(before), F.lit(0)).alias("_start"))
    )
    inside = Window.partitionBy(group, "_bucket").orderBy(key)
    return (
        dealt.withColumn("_rank", F.row_number().over(inside) - 1)
        .join(starts, [group, "_bucket"])
        .withColumn(out, (F.col("_start") + F.col("_rank")).cast("long"))
        .drop("_bucket", "_rank", "_start")
    )


def bounded_sample(df: DataFrame, key: str, group: str, most: int) -> DataFrame:
    """About ``most`` rows of each ``group`` value (all, where there are fewer), chosen by a hash of ``key``."""
    sizes = df.groupBy(group).agg(F.count("*").alias("_n"))
    share = F.pmod(F.xxhash64(F.lit(17), key), F.lit(1_000_000)) / F.lit(1_000_000.0)
    return df.join(F.broadcast(sizes), group).where(share * F.col("_n") < most).drop("_n")
