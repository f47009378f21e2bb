"""Pack documents into fixed-length training sequences by best fit over a length histogram."""

from __future__ import annotations

import base64
import os
import re
from collections import defaultdict
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import documents, numbered, stored

#: The vocabulary's split of a text into units that are encoded one by one.
SPLIT = r"'s|'t|'re|'ve|'m|'ll|'d| ?\p{L}+| ?\p{N}+| ?[^\s\p{L}\p{N}]+|\s+(?!\S)|\s+"
VOCABULARY = "byte_bpe_50k.tiktoken"
#: The vocabulary's one special token; a text that holds its string gets its id.
SPECIAL, SPECIAL_ID = "<|endoftext|>", (50256).to_bytes(4, "little")
#: A space between other white space belongs to a longer run; elsewhere a unit always starts at a space.
INNER_SPACE = re.compile(r"\s \s")
#: Encoded units that a task remembers before it starts afresh.
REMEMBERED = 400_000
PIECES = "piece int, start long, length long, ids binary"


class Encoder:
    """Token ids of texts; units seen before are looked up, not encoded again."""

    def __init__(self, folder: str):
        import regex
        import tiktoken

        with open(os.path.join(folder, VOCABULARY), "rb") as lines:
            ranks = {base64.b64decode(token): int(rank) for token, rank in map(bytes.split, lines)}
        self.units = regex.compile(SPLIT).findall
        self.encode = tiktoken.Encoding("corpus", pat_str=SPLIT, mergeable_ranks=ranks, special_tokens={}).encode_ordinary
        self.known: dict[str, bytes] = {}

    def __call__(self, text: str) -> bytes:
        """Ids as little-endian unsigned 32-bit numbers."""
        if SPECIAL in text:
            return SPECIAL_ID.join(map(self, text.split(SPECIAL)))
        if not text:
            return b""
        if INNER_SPACE.search(text):
            units = self.units(text)
        else:
            first, *rest = text.split(" ")
            units = [first, *[" " + chunk for chunk in rest]]
        known = self.known
        if len(known) > REMEMBERED:
            known.clear()
        for unit in set(units).difference(known):
            known[unit] = np.array(self.encode(unit), "<u4").tobytes()
        return b"".join([known[unit] for unit in units])


def tokenize_pieces(docs: DataFrame, capacity: int, tokenizer_dir: str, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Token ids of each document, ended by id 0 and cut into pieces of at most ``capacity``.

    Only the first piece of a document may be shorter than ``capacity``.  A
    null text counts as empty and gives the single id 0.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        encode = Encoder(tokenizer_dir)
        for batch in batches:
            for at in range(0, len(batch), 500):
                rows = []
                part = batch.iloc[at : at + 500]
                for name, body in zip(part["key"], part["text"]):
                    ids = encode(body) + b"\0\0\0\0"
                    total = len(ids) // 4
                    start, piece, end = 0, 0, (total - 1) % capacity + 1
                    while start < total:
                        rows.append((name, piece, start, end - start, ids[4 * start : 4 * end]))
                        start, piece, end = end, piece + 1, end + capacity
                yield pd.DataFrame(rows, columns=["key", "piece", "start", "length", "ids"])

    narrow = docs.select(F.col(key).alias("key"), F.coalesce(F.col(text), F.lit("")).alias("text"))
    kind = docs.schema[key].dataType.simpleString()
    return narrow.mapInPandas(run, f"key {kind}, {PIECES}").withColumnRenamed("key", key)


def plan_slots(histogram: dict[int, int], capacity: int) -> list[tuple[int, int, int, int, int]]:
    """Best-fit-decreasing over counts: (length, first rank, ranks, first sequence, offset) ranges.

    Pieces of ``length`` with ranks from ``first rank`` go one each to
    consecutive sequences at ``offset``.  Sequences with equal free space are
    handled together, so the work depends on ``capacity``, not on the number of pieces.
    """
    free: dict[int, list[tuple[int, int]]] = defaultdict(list)  # free space -> runs of (first sequence, how many)
    slots, opened = [], 0
    for length in sorted(histogram, reverse=True):
        rank, left = 0, histogram[length]
        while left:
            space = next((s for s in range(length, capacity) if free[s]), capacity)
            first, many = free[space].pop() if space < capacity else (opened, max(1, -(-left // (capacity // length))))
            opened += many if space == capacity else 0
            took = 0
            while left and space - took >= length:
                used = min(many, left)
                slots.append((length, rank, used, first, capacity - space + took))
                rank, left = rank + used, left - used
                if used < many:
                    if space - took < capacity:
                        free[space - took].append((first + used, many - used))
                    many = used
                took += length
            if space - took:
                free[space - took].append((first, many))
    return slots


def pack_pieces(pieces: DataFrame, capacity: int, key: str = "doc_id") -> DataFrame:
    """Add ``sequence_id`` and ``offset`` to pieces that have a ``length``.

    Only the counts by length (at most ``capacity``) reach the driver.  Pieces
    then take the planned slots by their rank within their length.
    """
    histogram = {r["length"]: r["n"] for r in pieces.groupBy("length").agg(F.count("*").alias("n")).collect()}
    slots = pieces.sparkSession.createDataFrame(
        plan_slots(histogram, capacity), "length long, _first long, _ranks long, _sequence long, _offset long"
    )
    ranked = numbered(pieces.withColumn("_piece", F.struct(key, "piece")), "length", "_piece", "_place", buckets=256)
    here = (F.col("_place") >= F.col("_first")) & (F.col("_place") < F.col("_first") + F.col("_ranks"))
    taken = ranked.join(F.broadcast(slots), "length").where(here)
    return taken.select(
        *pieces.columns, (F.col("_sequence") + F.col("_place") - F.col("_first")).alias("sequence_id"), F.col("_offset").alias("offset")
    )


def sequences(packed: DataFrame) -> DataFrame:
    """The packed token ids, one row per sequence, from pieces that still carry ``ids``."""
    parts = F.sort_array(F.collect_list(F.struct("offset", "ids")))
    joined = F.aggregate(parts, F.lit(b""), lambda done, part: F.concat(done, part["ids"]))
    return packed.groupBy("sequence_id").agg(joined.alias("ids"))


def pack_documents(docs: DataFrame, capacity: int = 2048, tokenizer_dir: str | None = None) -> DataFrame:
    """Where each piece of each document goes, with a checksum of its token ids."""
    pieces = tokenize_pieces(docs, capacity, tokenizer_dir or os.environ["TOKENIZER_DIR"])
    digests = pieces.select("doc_id", "piece", "start", "length", F.crc32("ids").alias("ids_crc32"))
    return pack_pieces(stored(digests, "token-pieces"), capacity)


def packed_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """All documents in sequences of at most 2048 tokens."""
    return pack_documents(documents(spark, data_root))
