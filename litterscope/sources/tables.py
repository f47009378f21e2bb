"""Typed scans of the raw survey and fixed geography tables."""

from __future__ import annotations

import os
from dataclasses import dataclass

from pyspark.sql import DataFrame, SparkSession

from litterscope.schemas import RAW_TABLES
from litterscope.session import configure


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read ``<root>/<name>.parquet`` with its declared schema.

    Declaring the schema keeps column types stable whatever the files hold and
    lets Spark prune columns and push filters into the Parquet scan.
    """
    configure(spark)
    schema = RAW_TABLES[name]
    return spark.read.schema(schema).parquet(os.path.join(root, f"{name}.parquet"))


@dataclass
class SurveyTables:
    """Lazy handles on every input table of one data set."""

    campaign: DataFrame
    trajectory_point: DataFrame
    trash: DataFrame
    volunteer: DataFrame
    trash_type: DataFrame
    river: DataFrame
    segment: DataFrame
    municipality: DataFrame
    department: DataFrame
    admin_state: DataFrame
    country: DataFrame
    coastline: DataFrame

    def replace(self, **changes: DataFrame) -> "SurveyTables":
        values = {k: getattr(self, k) for k in RAW_TABLES}
        values.update(changes)
        return SurveyTables(**values)


def load_tables(spark: SparkSession, root: str) -> SurveyTables:
    """All input tables under ``root`` as lazy DataFrames."""
    return SurveyTables(**{name: read_table(spark, root, name) for name in RAW_TABLES})
