"""Deal records to weighted shards by rendezvous hashing of their keys."""

from __future__ import annotations

from collections.abc import Sequence

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import documents, numbered


def rendezvous_shard(key: Column, weights: Sequence[float]) -> Column:
    """The shard whose weighted hash of ``key`` is best, from 0 to ``len(weights) - 1``.

    Each shard draws a uniform number u from the key and scores
    ``-weight / ln(u)``; the highest score wins.  A key's draws don't depend on
    the other shards, so a new shard takes rows only into itself and a removed
    one gives up only its own.  A null key counts as one key.
    """
    if not weights or min(weights) <= 0:
        raise ValueError("each shard needs a positive weight")
    draws = []
    for shard, weight in enumerate(weights):
        u = (F.shiftrightunsigned(F.xxhash64(F.lit(shard), key), 11) + F.lit(0.5)) / F.lit(float(1 << 53))
        draws.append(F.struct((F.lit(-float(weight)) / F.ln(u)).alias("score"), F.lit(shard).alias("shard")))
    return (F.greatest(*draws) if len(draws) > 1 else draws[0])["shard"]


def shard_documents(docs: DataFrame, n_shards: int = 8, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document with its shard, its gapless slot there, and its shard if one more were added.

    ``size`` is the text's UTF-8 length plus 1 and ``text_crc32`` its checksum;
    a null text counts as empty.  Repeated keys share a shard and get slots of
    their own.  Other columns are ignored; an empty table gives no rows.
    """
    body = F.coalesce(F.col(text), F.lit(""))
    dealt = docs.select(
        F.col(key),
        (F.octet_length(body) + 1).cast("long").alias("size"),
        F.crc32(F.encode(body, "UTF-8")).alias("text_crc32"),
        F.lit("key").alias("law"),
        rendezvous_shard(F.col(key), [1.0] * n_shards).alias("shard"),
        rendezvous_shard(F.col(key), [1.0] * (n_shards + 1)).alias("grown_shard"),
    )
    return numbered(dealt, "shard", key, "slot").select(
        key, "size", "text_crc32", "law", "shard", "slot", "grown_shard"
    )


def document_shards(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents over eight equal shards."""
    return shard_documents(documents(spark, data_root))
