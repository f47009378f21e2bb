"""Micro-batch sinks that make ``foreachBatch`` output exactly-once.

Each micro-batch writes into its own ``batch=<id>`` folder with overwrite, so a
batch replayed after a restart replaces its earlier output instead of adding
to it.  Together with the source checkpoint this means a restart neither
repeats nor skips rows.
"""

from __future__ import annotations

import os

from pyspark.errors import AnalysisException
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.schemas import RAW_TABLES
from litterscope.session import configure


def stream_table(spark: SparkSession, root: str, name: str, files_per_trigger: int | None = None) -> DataFrame:
    """Read ``<root>/<name>.parquet`` (a file or a folder of files) as a stream, in file order.

    A micro-batch takes up to ``files_per_trigger`` new files or, without it, as many as hold about a gigabyte,
    so a backlog of small files doesn't cost a micro-batch each.
    """
    configure(spark)
    path = os.path.join(root, f"{name}.parquet")
    limit = ("maxBytesPerTrigger", 1 << 30) if files_per_trigger is None else ("maxFilesPerTrigger", files_per_trigger)
    reader = spark.readStream.schema(RAW_TABLES[name]).option(*limit)
    place = spark._jvm.org.apache.hadoop.fs.Path(path)
    if place.getFileSystem(spark._jsc.hadoopConfiguration()).getFileStatus(place).isDirectory():
        return reader.parquet(path)
    return reader.option("pathGlobFilter", f"{name}.parquet").parquet(root)


class BatchFolders:
    """A table made of one folder per micro-batch id."""

    def __init__(self, spark: SparkSession, path: str):
        self.spark = spark
        self.path = path.rstrip("/")

    def write(self, batch_id: int, df: DataFrame) -> None:
        df.write.mode("overwrite").parquet(f"{self.path}/batch={batch_id}")

    def read(self, before: int | None = None) -> DataFrame | None:
        try:
            df = self.spark.read.parquet(self.path)
        except AnalysisException:
            return None
        if before is not None:
            df = df.where(F.col("batch") < before)
        return df


def run_available(stream: DataFrame, handler, checkpoint: str) -> None:
    """Process everything available now through ``handler(batch_df, batch_id)`` and stop."""
    q = stream.writeStream.foreachBatch(handler).option("checkpointLocation", checkpoint).trigger(availableNow=True).start()
    q.awaitTermination()
