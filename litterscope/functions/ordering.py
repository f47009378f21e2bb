"""Per-group ordered operations that stay balanced when one group is huge.

A plain ``Window.partitionBy(campaign)`` sends every fix of a campaign to one
task.  One long-running campaign can hold a large share of all fixes, so the
ordered work here is split by ``(group, bucket)``, where the bucket is a coarse
slice of the sort order (an hour of time, or an id range for rows without
time).  Only a small per-bucket summary needs a whole-group window.
"""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

EPOCH_MICROS = "timestampdiff(MICROSECOND, TIMESTAMP_NTZ'1970-01-01 00:00:00', {c})"

# Null-time rows sort after all timed rows; their buckets start above any time bucket.
_NULL_TIME_BUCKET_BASE = 1 << 40


def epoch_micros(col: str) -> Column:
    return F.expr(EPOCH_MICROS.format(c=f"`{col}`"))


def time_id_bucket(time_col: str, id_col: str, bucket_seconds: int = 3600, id_bucket: int = 100_000) -> Column:
    """Bucket consistent with ordering by (time ascending, nulls last, id)."""
    return F.when(
        F.col(time_col).isNotNull(), F.floor(epoch_micros(time_col) / F.lit(bucket_seconds * 1_000_000))
    ).otherwise(F.lit(_NULL_TIME_BUCKET_BASE) + F.floor(F.col(id_col) / F.lit(id_bucket)))


def time_id_order(time_col: str, id_col: str) -> list[Column]:
    return [F.col(time_col).asc_nulls_last(), F.col(id_col).asc()]


def sort_key(time_col: str, id_col: str) -> Column:
    """A struct whose natural order is (time ascending, nulls last, id)."""
    return F.struct(F.col(time_col).isNull().alias("tn"), F.col(time_col).alias("t"), F.col(id_col).alias("i"))


def lag_in_order(
    df: DataFrame,
    group: Sequence[str],
    bucket: str,
    key: Column,
    values: Sequence[str],
    prefix: str = "prev_",
) -> DataFrame:
    """Add ``prefix + v`` holding each row's predecessor's value in (group, key) order.

    ``bucket`` must be non-decreasing in ``key`` within a group.  The window
    runs per (group, bucket); the first row of a bucket takes the last row of
    the nearest earlier bucket through a small per-bucket summary.
    """
    group = list(group)
    vals = F.struct(*[F.col(v) for v in values])
    w = Window.partitionBy(*group, bucket).orderBy(key)
    with_lag = df.withColumn("_k", key).withColumn("_prev", F.lag(vals).over(w)).withColumn(
        "_first", F.row_number().over(w) == 1
    )
    last = with_lag.groupBy(*group, bucket).agg(F.max(F.struct("_k", vals.alias("v"))).alias("_last"))
    wb = Window.partitionBy(*group).orderBy(bucket)
    carry = last.select(*group, bucket, F.lag("_last.v").over(wb).alias("_carry"))
    out = with_lag.join(carry, [*group, bucket], "left")
    prev = F.when(F.col("_first"), F.col("_carry")).otherwise(F.col("_prev"))
    out = out.withColumn("_p", prev)
    return out.select(
        *[c for c in df.columns], *[F.col("_p")[v].alias(prefix + v) for v in values]
    )


def dense_sequence(df: DataFrame, group: Sequence[str], bucket: str, key: Column, name: str = "seq") -> DataFrame:
    """Add a 0-based position of each row within its group in ``key`` order."""
    group = list(group)
    w = Window.partitionBy(*group, bucket).orderBy(key)
    numbered = df.withColumn("_rn", F.row_number().over(w))
    counts = numbered.groupBy(*group, bucket).agg(F.count(F.lit(1)).alias("_n"))
    wb = Window.partitionBy(*group).orderBy(bucket).rowsBetween(Window.unboundedPreceding, -1)
    offsets = counts.select(*group, bucket, F.coalesce(F.sum("_n").over(wb), F.lit(0)).alias("_off"))
    out = numbered.join(offsets, [*group, bucket])
    return out.withColumn(name, F.col("_off") + F.col("_rn") - 1).drop("_rn", "_off")
