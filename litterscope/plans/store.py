"""Versioned Parquet store for the published tables and the work ledger.

Each table is split into buckets by the campaign, river or segment that a row
belongs to.  Parquet files cannot be updated in place, so a run writes new
files for the buckets that it changes and then appends one manifest, which
names the files of every bucket: the new ones, and those of earlier versions
for all others.  Readers take the newest manifest, so a run that fails half-way
changes nothing that readers see.  One writer at a time is assumed.
"""

from __future__ import annotations

import datetime as dt
import json
import logging
import time
import uuid
from dataclasses import dataclass, field
from functools import partial

from pyspark.errors import AnalysisException
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.types import StructType

from litterscope.functions.joins import at_once

_log = logging.getLogger(__name__)

_MANIFEST = "version long, table string, schema string, buckets int, bucket int, path string, written timestamp_ntz"
_BUCKET = "store_bucket"
#: The column that names a row's bucket, by table; other tables have one bucket.
BUCKET_KEYS = {
    "campaign": "id",
    "campaign_river": "id_ref_campaign_fk",
    "trajectory_point": "id_ref_campaign_fk",
    "trajectory_point_river": "id_ref_campaign_fk",
    "trash": "id_ref_campaign_fk",
    "trash_river": "id_ref_campaign_fk",
    "river": "id",
    "segment": "id",
    "campaign_flags": "id",
    "ledger": "campaign_id",
}


@dataclass
class StoredTable:
    schema: StructType
    files: dict[int, str] = field(default_factory=dict)


class PublishedStore:
    """Tables under ``root``.  ``buckets`` counts when the store is new; later it keeps the number it began with."""

    def __init__(self, spark: SparkSession, root: str, buckets: int = 16):
        self.spark = spark
        self.root = root.rstrip("/")
        self._buckets = buckets

    def _manifest(self, version: int | None = None) -> tuple[int, int, dict[str, StoredTable]] | None:
        try:
            log = self.spark.read.schema(_MANIFEST).parquet(f"{self.root}/_versions")
        except AnalysisException:
            return None
        version = version or log.agg(F.max("version")).first()[0]
        if version is None:
            return None
        tables: dict[str, StoredTable] = {}
        for row in (rows := log.where(F.col("version") == version).collect()):
            table = tables.setdefault(row.table, StoredTable(StructType.fromJson(json.loads(row.schema))))
            if row.path:
                table.files[row.bucket] = row.path
        return version, rows[0].buckets, tables

    def latest(self) -> int | None:
        """Number of the newest complete version, or None."""
        manifest = self._manifest()
        return manifest and manifest[0]

    def files(self, name: str, version: int | None = None) -> dict[int, str]:
        """The folder of each bucket of a table in the newest version or an earlier one."""
        manifest = self._manifest(version)
        return dict(manifest[2][name].files) if manifest and name in manifest[2] else {}

    def read(self, name: str, buckets: list[int] | None = None, version: int | None = None) -> DataFrame | None:
        """A table of the newest version or an earlier one, or only some of its buckets; None if it was never written."""
        manifest = self._manifest(version)
        if manifest is None or name not in manifest[2]:
            return None
        table = manifest[2][name]
        paths = [path for bucket, path in sorted(table.files.items()) if buckets is None or bucket in buckets]
        if not paths:
            return self.spark.createDataFrame([], table.schema)
        return self.spark.read.schema(table.schema).parquet(*paths)

    def bucket(self, key: str | None) -> Column:
        manifest = self._manifest()
        return self._bucket_among(key, manifest[1] if manifest else self._buckets)

    def _bucket_among(self, key: str | None, buckets: int) -> Column:
        return F.lit(0) if key is None else F.pmod(F.xxhash64(F.col(key).cast("string")), F.lit(buckets)).cast("int")

    def buckets_of(self, keys: DataFrame) -> list[int]:
        """The buckets that rows with these keys (the only column) fall into."""
        return sorted(row[0] for row in keys.select(self.bucket(keys.columns[0])).distinct().collect())

    def write(
        self, tables: dict[str, DataFrame], sort_keys: dict[str, list] | None = None, changed: dict[str, list[int]] | None = None
    ) -> None:
        """Publish a new version.

        Each of ``tables`` is replaced as a whole or, if ``changed`` names some of
        its buckets, in these alone.  All other files are carried over.
        """
        manifest = self._manifest()
        version, buckets, stored = manifest or (0, self._buckets, {})

        def written(name: str, df: DataFrame) -> StoredTable:
            # A folder of its own for each attempt: what a failed run left behind never blocks the next one.
            folder, started = f"{self.root}/{name}/{uuid.uuid4().hex[:12]}", time.time()
            own = None if changed is None else changed.get(name)
            out = df.withColumn(_BUCKET, self._bucket_among(BUCKET_KEYS.get(name), buckets))
            if own is not None:
                out = out.where(F.col(_BUCKET).isin(own))
            out = out.repartition(_BUCKET).sortWithinPartitions(_BUCKET, *(sort_keys or {}).get(name, []))
            out.write.partitionBy(_BUCKET).parquet(folder)
            kept = {} if own is None or name not in stored else {b: path for b, path in stored[name].files.items() if b not in own}
            _log.info("wrote %s in %.1fs", name, time.time() - started)
            return StoredTable(df.schema, kept | self._written(folder))

        new = at_once(self.spark, [partial(written, name, df) for name, df in tables.items()])
        self._publish(version + 1, buckets, stored | dict(zip(tables, new)))

    def _written(self, folder: str) -> dict[int, str]:
        place = self.spark._jvm.org.apache.hadoop.fs.Path(folder)
        names = [status.getPath().getName() for status in place.getFileSystem(self.spark._jsc.hadoopConfiguration()).listStatus(place)]
        return {int(name.split("=")[1]): f"{folder}/{name}" for name in names if name.startswith(f"{_BUCKET}=")}

    def _publish(self, version: int, buckets: int, tables: dict[str, StoredTable]) -> None:
        rows = [
            (version, name, table.schema.json(), buckets, bucket, path, dt.datetime.now())
            for name, table in tables.items()
            for bucket, path in (table.files or {None: None}).items()
        ]
        self.spark.createDataFrame(rows, _MANIFEST).coalesce(1).write.mode("append").parquet(f"{self.root}/_versions")
