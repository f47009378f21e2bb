"""Prepare a training corpus: filter, deduplicate, mix and pack the documents of a data folder.

Each stage takes (spark, docs, data_root) and returns what the next one reads.
All but the last return whole documents with their own columns.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from litterscope.llm import exact_dedup, mixing, ngram_join, packing, quality_rules
from litterscope.llm.common import documents, stored


def quality(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Drop documents that fail a quality rule."""
    return quality_rules.keep_good(docs)


def exact_copies(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keep one of equal texts."""
    return exact_dedup.drop_duplicates(docs)


def near_copies(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Keep one of each group of near duplicates."""
    return ngram_join.keep_one_each(docs)


def source_mix(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Take documents so that their domains reach the target weights."""
    return mixing.take_mix(docs, spark.read.parquet(f"{data_root}/labels.parquet"))


def sequences(spark: SparkSession, docs: DataFrame, data_root: str) -> DataFrame:
    """Place every document in sequences of 2048 tokens."""
    return packing.pack_documents(docs)


STAGES = [
    ("quality rules", quality),
    ("exact dedup", exact_copies),
    ("near duplicates", near_copies),
    ("source mix", source_mix),
    ("packing", sequences),
]


def run(spark: SparkSession, data_root: str) -> DataFrame:
    """All stages over the folder's documents, each stored before the next begins."""
    docs = documents(spark, data_root)
    for name, stage in STAGES:
        docs = stored(stage(spark, docs, data_root), name.replace(" ", "-"))
    return docs
