"""Exact duplicates by two Bloom passes: only rows whose hash may repeat are shuffled."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import documents, stored

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
#: Bits in one stored piece of the filter, as bitmap_construct_agg builds them.
PIECE_BITS = 32_768
#: The filter never exceeds this many bits (32 MB), so it can be broadcast whatever the table's size.
#: A fuller filter lets more rows through to the shuffle; results stay the same.
MAX_FILTER_BITS = 1 << 28


def text_digest(text: str):
    """SHA-256 of the text after lower-casing A to Z; null counts as empty."""
    return F.sha2(F.encode(F.translate(F.coalesce(F.col(text), F.lit("")), UPPER, LOWER), "UTF-8"), 256)


def _cell(digest: str, seed: int, bits: int):
    return F.pmod(F.xxhash64(F.lit(seed), F.col(digest)), F.lit(bits))


def repeated_filter(digests: DataFrame, digest: str = "text_sha256") -> tuple[DataFrame, int]:
    """First pass: a filter of the cells that two or more rows fall into, and its number of bits.

    Each row has two cells.  Only cell numbers are counted, never rows.
    """
    bits = PIECE_BITS
    while bits < min(MAX_FILTER_BITS, 16 * digests.count()):
        bits *= 2
    cells = digests.select(F.explode(F.array(_cell(digest, 1, bits), _cell(digest, 2, bits))).alias("cell"))
    twice = cells.groupBy("cell").agg(F.count("*").alias("n")).where("n > 1")
    pieces = twice.groupBy(F.expr(f"cell div {PIECE_BITS}").alias("piece")).agg(
        F.bitmap_construct_agg(F.col("cell") % PIECE_BITS).alias("bitmap")
    )
    return pieces, bits


def with_possible_repeats(rows: DataFrame, pieces: DataFrame, bits: int, digest: str = "text_sha256") -> DataFrame:
    """Second pass: add ``_may_repeat``, false only where no other row can have the same digest."""
    found = F.lit(True)
    for seed in (1, 2):
        cell, piece, bitmap = _cell(digest, seed, bits), f"_piece{seed}", f"_bitmap{seed}"
        own = pieces.select(F.col("piece").alias(piece), F.col("bitmap").alias(bitmap))
        rows = rows.withColumn(piece, F.floor(cell / PIECE_BITS))
        rows = rows.join(F.broadcast(own), piece, "left")
        place = cell % PIECE_BITS
        byte = F.conv(F.hex(F.substring(F.col(bitmap), F.floor(place / 8).cast("int") + 1, F.lit(1))), 16, 10).cast("int")
        bit = F.floor(byte / F.pow(F.lit(2), place % 8)) % 2
        found = found & F.coalesce(bit == 1, F.lit(False))
    return rows.withColumn("_may_repeat", found).drop("_piece1", "_piece2", "_bitmap1", "_bitmap2")


def duplicate_groups(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: which row of its equal texts stays, and how many there are.

    Texts are equal when identical after lower-casing A to Z; null counts as
    empty.  The largest key stays.  Rows that repeat both key and text all
    count in ``group_size`` and share one verdict.
    """
    digests = stored(docs.select(key, text_digest(text).alias("text_sha256")), "text-digests")
    flagged = with_possible_repeats(digests, *repeated_filter(digests))
    single = flagged.where(~F.col("_may_repeat")).select(
        key, F.col(key).alias("keep_id"), F.lit(1).cast("long").alias("group_size"), "text_sha256"
    )
    several = flagged.where("_may_repeat")
    groups = several.groupBy("text_sha256").agg(F.max(key).alias("keep_id"), F.count("*").alias("group_size"))
    grouped = several.join(groups, "text_sha256").select(key, "keep_id", "group_size", "text_sha256")
    return single.unionByName(grouped).select(
        key, "keep_id", "group_size", F.col(key).eqNullSafe(F.col("keep_id")).alias("kept"), "text_sha256"
    )


def drop_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row of each text, with its own columns; texts that can't repeat are never shuffled.

    The row with the largest key stays, one of them if several have it; a row
    without a key stays where no other has one.  Equal rows are merged before
    they are shuffled, so a text that fills most of the table is no burden.
    """
    names = docs.columns
    digests = stored(docs.select(text_digest(text).alias("text_sha256")), "text-digests")
    pieces, bits = repeated_filter(digests)
    whole = docs.select(F.struct(*names).alias("_row"), text_digest(text).alias("text_sha256"))
    flagged = with_possible_repeats(whole, stored(pieces, "repeated-filter"), bits)
    several = flagged.where("_may_repeat").groupBy("text_sha256").agg(F.max_by("_row", F.struct(F.col("_row")[key])).alias("_row"))
    return flagged.where(~F.col("_may_repeat")).select("_row.*").unionByName(several.select("_row.*"))


def exact_duplicates(spark: SparkSession, data_root: str) -> DataFrame:
    """Equal texts among all documents."""
    return duplicate_groups(documents(spark, data_root))
