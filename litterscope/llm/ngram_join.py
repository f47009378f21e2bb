"""Near-duplicate join on word shingles: MinHash candidates, Bayesian pruning, exact verification."""

from __future__ import annotations

import re
from collections.abc import Iterator
from functools import cache

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import documents, numbered, stored
from litterscope.session import ship_package

WORD = re.compile(r"[^\W_]+")
WIDTH, THRESHOLD = 5, 0.8
#: A pair at the threshold shares no band with probability (1 - 0.8 ** 6) ** 32, below 0.0001.
BANDS, ROWS = 32, 6
#: MinHash values compared at a time, and the posterior probability below which a pair is dropped.
STEP, TOLERANCE = 32, 1e-6
#: Documents in one block; larger groups are compared block by block.
BLOCK = 256
#: Sketches in one block of a bucket.
SKETCHES = 4096
FACTORS = np.random.RandomState(7).randint(1, 1 << 62, BANDS * ROWS).astype(np.uint64) * np.uint64(2) + np.uint64(1)
MIX = np.random.RandomState(8).randint(1, 1 << 62, WIDTH).astype(np.uint64) * np.uint64(2) + np.uint64(1)


class Shingler:
    """Sorted distinct 64-bit hashes of a text's five-word shingles (one of all words, if there are fewer)."""

    def __init__(self):
        self.known: dict[str, int] = {}

    def __call__(self, text: str | None) -> np.ndarray:
        from xxhash import xxh3_64_intdigest

        words = WORD.findall((text or "").lower())
        if len(self.known) > 400_000:
            self.known.clear()
        for word in set(words).difference(self.known):
            self.known[word] = xxh3_64_intdigest(word)
        codes = np.array([self.known[w] for w in words], np.uint64)
        width = min(WIDTH, len(codes))
        if not width:
            return codes
        mixed = sum(codes[i : len(codes) - width + i + 1] * MIX[i] for i in range(width))
        return np.unique(mixed ^ (mixed >> np.uint64(29)))


def signatures(sets: list[np.ndarray]) -> np.ndarray:
    """MinHash values, one row per non-empty set."""
    every, starts = np.concatenate(sets), np.cumsum([0, *map(len, sets[:-1])])
    return np.stack([np.minimum.reduceat(every * a, starts) >> np.uint64(20) for a in FACTORS], axis=1)


@cache
def least_matches(compared: int) -> int:
    """Fewest equal MinHash values of ``compared`` for which the similarity may still reach the threshold.

    Under a uniform prior, the posterior probability of similarity t or more
    after m matches of n is that of at most m successes in n + 1 trials of chance t.
    """
    chance, total = (1 - THRESHOLD) ** (compared + 1), 0.0
    for m in range(compared + 1):
        total += chance
        if total >= TOLERANCE:
            return m
        chance *= (compared + 1 - m) / (m + 1) * THRESHOLD / (1 - THRESHOLD)
    return compared


def first_reached(marks: np.ndarray) -> np.ndarray:
    """For each sketch, the place of the first one that it reaches through pairs that may be similar.

    A sketch is compared only with those not reached yet, so a bucket of near
    copies takes few comparisons.
    """
    reached, rest = np.arange(len(marks)), np.arange(len(marks))
    while len(rest) > 1:
        first, rest = rest[0], rest[1:]
        waiting = [first]
        while waiting and len(rest):
            row, stay = marks[waiting.pop()], np.arange(len(rest))
            matches = np.zeros(len(rest), np.int64)
            for done in range(0, len(row), STEP):
                matches = matches + (marks[rest[stay], done : done + STEP] == row[done : done + STEP]).sum(axis=1)
                near = matches >= least_matches(done + STEP)
                stay, matches = stay[near], matches[near]
            reached[rest[stay]] = first
            waiting.extend(rest[stay])
            rest = np.delete(rest, stay)
    return reached


def similar(sets: list[np.ndarray], allowed: np.ndarray) -> np.ndarray:
    """Which of the ``allowed`` pairs have a Jaccard similarity of at least the threshold (square, symmetric)."""
    marks = signatures(sets)
    left, right = np.nonzero(np.triu(allowed, 1))
    matches = np.zeros(len(left), np.int32)
    for done in range(0, marks.shape[1], STEP):
        part = marks[:, done : done + STEP]
        matches = matches + (part[left] == part[right]).sum(axis=1)
        stay = matches >= least_matches(done + STEP)
        left, right, matches = left[stay], right[stay], matches[stay]
    result = np.zeros_like(allowed)
    if len(left):
        rows = np.unique(np.concatenate([left, right]))
        sizes = np.array([len(sets[i]) for i in rows])
        names, columns = np.unique(np.concatenate([sets[i] for i in rows]), return_inverse=True)
        owner = np.repeat(np.arange(len(rows)), sizes)
        order = np.argsort(columns, kind="stable")
        columns, owner = columns[order], owner[order]
        common = np.zeros((len(rows), len(rows)), np.float32)
        for first in range(0, len(names), 8192):
            a, b = np.searchsorted(columns, [first, first + 8192])
            held = np.zeros((len(rows), 8192), np.float32)
            held[owner[a:b], columns[a:b] - first] = 1
            common += held @ held.T
        place = np.searchsorted(rows, np.stack([left, right]))
        both = common[place[0], place[1]].astype(np.int64)
        near = 5 * both >= 4 * (sizes[place[0]] + sizes[place[1]] - both)
        result[left[near], right[near]] = result[right[near], left[near]] = True
    return result


def sketch(docs: DataFrame, key: str, text: str) -> DataFrame:
    """``key``, ``content`` (equal for equal shingle sets, null without words), the band hashes and one byte of each MinHash value."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shingles = Shingler()
        for batch in batches:
            for at in range(0, len(batch), 100):
                part = batch.iloc[at : at + 100]
                sets = [shingles(t) for t in part["text"]]
                full = [i for i, s in enumerate(sets) if len(s)]
                content, bands, kept = [None] * len(sets), [None] * len(sets), [None] * len(sets)
                if full:
                    marks = signatures([sets[i] for i in full])
                    hashed = ((marks.reshape(len(full), BANDS, ROWS) * FACTORS[:ROWS]).sum(axis=2) ^ FACTORS[:BANDS]).view(np.int64)
                    for i, row, mark in zip(full, hashed, marks.astype(np.uint8)):
                        kept[i] = mark.tobytes()
                        content[i], bands[i] = f"{len(sets[i])}-{int((sets[i] * FACTORS[0]).sum()):x}-{int(np.bitwise_xor.reduce(sets[i])):x}", row
                yield pd.DataFrame({"key": part["key"].to_numpy(), "content": content, "bands": bands, "marks": kept})

    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(run, "key long, content string, bands array<long>, marks binary")


def least_reached(links: DataFrame) -> DataFrame:
    """``key, label`` for links ``src, dst``: the least key reached from each key that is not itself the least.

    Each round ties the larger neighbours of a key to its least neighbour, then
    the smaller ones, until every key is tied to the least key alone.  Rounds
    are stored, so the next one starts from a table of known size.
    """
    edges = stored(links.select(F.greatest("src", "dst").alias("a"), F.least("src", "dst").alias("b")).where("a <> b").distinct(), "ties")
    before = None
    while True:
        now = edges.agg(F.count("*"), F.bit_xor(F.xxhash64("a", "b"))).first()
        if now == before or not now[0]:
            return edges.select(F.col("a").alias("key"), F.col("b").alias("label"))
        both = edges.union(edges.select("b", "a"))
        least = both.groupBy("a").agg(F.min("b").alias("least"))
        larger = both.join(least, "a").where("b > a").select(F.col("b").alias("a"), F.least("a", "least").alias("b"))
        least = larger.groupBy("a").agg(F.min("b").alias("least"))
        ties = larger.join(least, "a").select(F.explode(F.array("a", "b")).alias("a"), F.col("least").alias("b"))
        edges, before = stored(ties.where("a <> b").distinct(), "ties"), now


def candidate_groups(classes: DataFrame) -> DataFrame:
    """Classes that may be similar to another: ``key, group``.

    Classes meet in buckets of equal band hashes, where their MinHash values
    are compared; only pairs that pass the pruning tie them.  Texts that merely
    share some boilerplate thus stay apart and are not read again.  Buckets
    with the same members are compared once, and large ones in blocks.
    """
    banded = classes.select("key", F.explode("bands").alias("band"))
    members = [F.count("*").alias("n"), F.min("key").alias("head"), F.bit_xor(F.xxhash64("key")).alias("code")]
    buckets = banded.groupBy("band").agg(*members).where("n > 1").groupBy("n", "head", "code").agg(F.min("band").alias("band"))
    blocks, own, other = F.ceil(F.col("n") / SKETCHES).cast("int"), F.col("own"), F.col("other")
    shared = max(1, classes.count() // 1024)
    jobs = (
        banded.join(buckets.select("band", blocks.alias("blocks")), "band")
        .withColumn("own", F.pmod(F.xxhash64("key", "band"), F.col("blocks")).cast("int"))
        .select("key", "band", "blocks", "own", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .where("blocks = 1 OR own <> other")
        .select("key", "band", F.least(own, other).alias("low"), F.greatest(own, other).alias("high"), "blocks")
        .withColumn("job", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("band"), F.lit(shared))).otherwise(F.col("band")))
    )

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        rows = rows.sort_values(["band", "key"])
        keys, bands = rows["key"].to_numpy(), rows["band"].to_numpy()
        marks = np.frombuffer(b"".join(rows["marks"]), np.uint8).reshape(len(rows), -1)
        starts = np.flatnonzero(np.append(True, bands[1:] != bands[:-1]))
        heads = np.concatenate([keys[a + first_reached(marks[a:b])] for a, b in zip(starts, np.append(starts[1:], len(rows)))])
        return pd.DataFrame({"src": keys, "dst": heads})[keys != heads]

    compared = jobs.join(classes.select("key", "marks"), "key").groupBy("job", "low", "high")
    found = least_reached(compared.applyInPandas(run, "src long, dst long"))
    return found.union(found.select("label", "label").distinct()).toDF("key", "group")


def verified_links(members: DataFrame) -> DataFrame:
    """For rows ``key, group, copies, text``: ``key, linked, head``, several rows per key.

    ``linked`` sums to the number of similar documents with other content;
    ``head`` is the least key reached through links, so no pair has to be written.
    """
    placed = numbered(members.drop("text"), "group", "key", "place", buckets=64)
    sizes = placed.groupBy("group").agg(F.ceil(F.count("*") / BLOCK).cast("int").alias("blocks"))
    own, other = F.floor(F.col("place") / BLOCK).cast("int"), F.col("other")
    jobs = (
        placed.join(sizes, "group")
        .select("key", "group", "copies", own.alias("own"), "blocks", F.explode(F.sequence(F.lit(0), F.col("blocks") - 1)).alias("other"))
        .select("key", "group", "copies", "own", F.least("own", other).alias("low"), F.greatest("own", other).alias("high"), "blocks")
    )
    # Small groups share a task's call; each is still compared only within itself.
    shared = max(1, members.count() // BLOCK)
    jobs = jobs.withColumn("job", F.when(F.col("blocks") == 1, F.pmod(F.xxhash64("group"), F.lit(shared))).otherwise(-1 - F.col("group")))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        shingles, found = Shingler(), []
        for _, part in rows.groupby("group", sort=False):
            if len(part) < 2:
                continue
            sets, own = [shingles(t) for t in part["text"]], part["own"].to_numpy()
            apart = part["low"].iloc[0] != part["high"].iloc[0]
            near = similar(sets, own[:, None] != own[None, :] if apart else np.ones((len(own), len(own)), bool))
            keys, head = part["key"].to_numpy(), part["key"].to_numpy().copy()
            while True:
                least = np.minimum(head, np.where(near, head[None, :], np.iinfo(np.int64).max).min(axis=1))
                if (least == head).all():
                    break
                head = least
            found.append(pd.DataFrame({"key": keys, "linked": near @ part["copies"].to_numpy(), "head": head})[near.any(axis=1)])
        return pd.concat(found) if found else pd.DataFrame({"key": [], "linked": [], "head": []}, dtype=np.int64)

    return jobs.join(members.select("key", "text"), "key").groupBy("job", "low", "high").applyInPandas(run, "key long, linked long, head long")


def near_duplicates(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: its class of near duplicates and how many other documents are similar to it.

    Two documents are linked when the Jaccard similarity of their five-word
    shingles is 0.8 or more; ``class_id`` is the least key reached through
    links.  Texts without words are linked to nothing.  Repeated keys are
    merged.  The key must be an integer.
    """
    ship_package(docs.sparkSession)
    sketched = stored(sketch(docs, key, text), "shingle-sketches")
    content = F.coalesce("content", F.concat(F.lit("empty "), F.col("key").cast("string")))
    rows = sketched.select("key", content.alias("content"), "bands", "marks").where("key IS NOT NULL")
    classes = stored(rows.groupBy("content").agg(F.min("key").alias("key"), F.count("*").alias("copies"), F.first("bands").alias("bands"), F.first("marks").alias("marks")), "shingle-classes")
    groups = candidate_groups(classes.where("bands IS NOT NULL"))
    members = groups.join(classes.select("key", "copies"), "key")
    texts = docs.select(F.col(key).alias("key"), F.col(text).alias("text"))
    links = stored(verified_links(stored(texts.join(members, "key"), "near-candidates")), "near-links")
    labels = least_reached(links.select(F.col("key").alias("src"), F.col("head").alias("dst")))
    figures = classes.select("content", "key", "copies").join(links.groupBy("key").agg(F.sum("linked").alias("linked")), "key", "left").join(labels, "key", "left")
    merged = figures.select(
        "content", F.coalesce("label", "key").alias("class_id"), (F.col("copies") - 1 + F.coalesce("linked", F.lit(0))).alias("n_links")
    )
    return rows.select("key", "content").join(merged, "content").select(F.col("key").alias(key), "class_id", "n_links")


def keep_one_each(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The document with the least key of each class, with its own columns.

    Documents without a key can't be named in a class and all stay; rows that
    repeat a key stay or go together.
    """
    first = near_duplicates(docs, key, text).where(F.col(key) == F.col("class_id")).select(key)
    return docs.join(first, key, "left_semi").select(*docs.columns).unionByName(docs.where(F.col(key).isNull()))


def document_near_duplicates(spark: SparkSession, data_root: str) -> DataFrame:
    """Near duplicates among all documents."""
    return near_duplicates(documents(spark, data_root))
