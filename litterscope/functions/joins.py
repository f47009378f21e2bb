"""Lineage cuts for iterated joins, and steps that run side by side."""

from __future__ import annotations

from collections.abc import Callable
from concurrent.futures import ThreadPoolExecutor
from typing import TypeVar

from pyspark import inheritable_thread_target
from pyspark.sql import DataFrame, SparkSession

from litterscope.session import checkpoint_dir, scratch_path

T = TypeVar("T")


def at_once(spark: SparkSession, steps: list[Callable[[], T]], most: int = 4) -> list[T]:
    """Run steps that don't need each other, up to ``most`` at a time; their results in order.

    Each step plans and starts its Spark jobs from a thread of its own, so cores
    that one job leaves idle serve another.
    """
    with ThreadPoolExecutor(most) as pool:
        return list(pool.map(lambda step: step(), [inheritable_thread_target(spark)(step) for step in steps]))


def cut_lineage(df: DataFrame) -> DataFrame:
    """Materialise ``df`` into the shared checkpoint folder and return a DataFrame reading it."""
    checkpoint_dir(df.sparkSession)
    return df.checkpoint(eager=True)


def written(df: DataFrame, name: str) -> DataFrame:
    """Write ``df`` into the shared checkpoint folder as a table and read it back, so its size is known to later joins."""
    path = scratch_path(df.sparkSession, name)
    df.write.parquet(path)
    return df.sparkSession.read.schema(df.schema).parquet(path)
