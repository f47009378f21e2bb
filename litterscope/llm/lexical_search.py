"""Ranked lexical search of many items over all documents by a dual-tree search.

Items and documents are both arranged in hierarchies whose nodes hold, for every
term, the largest value below them.  The product of two nodes bounds the score
of every pair below, so whole batches of pairs are left out when the bound is
under the weakest score that the node's items still accept.  Results are exact.
"""

from __future__ import annotations

import math
from collections import Counter
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from litterscope.llm.common import documents, stored
from litterscope.session import ship_package

#: Results per item, and terms of items that are searched at a time (all tasks hold their weights).
BEST, TERMS = 50, 100_000
#: Documents in the lowest nodes, and children of a node above.
LEAF, FAN = 16, 8
#: Values in the lowest document nodes that a task holds at a time.
HELD = 8_000_000
#: Terms are runs of ASCII letters, digits and all characters beyond ASCII; only A to Z are lower-cased.
TERM_BYTES = bytes(b + 32 if 65 <= b <= 90 else b if b >= 128 or chr(b).isalnum() else 32 for b in range(256))


def terms_of(text: str | None) -> list[bytes]:
    return (text or "").encode().translate(TERM_BYTES).split()


def item_terms(items: DataFrame, key: str, text: str) -> DataFrame:
    """``item, term``, each pair once; rows that repeat a key are one item."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            for item, body in zip(batch["item"], batch["text"]):
                terms = list(set(terms_of(body)))
                yield pd.DataFrame({"item": pd.array([item] * len(terms), "Int64"), "term": terms})

    named = items.select(F.col(key).cast("long").alias("item"), F.col(text).alias("text"))
    return named.mapInPandas(run, "item long, term binary").distinct()


def term_counts(docs: DataFrame, terms: dict[bytes, int], key: str, text: str) -> DataFrame:
    """``doc, size`` (terms with repeats) and the numbers and counts of the known terms, as little-endian arrays."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            rows = []
            for body in batch["text"]:
                words = terms_of(body)
                counts = Counter(map(terms.get, words))
                counts.pop(None, None)
                rows.append((len(words), np.fromiter(counts, "<i4", len(counts)).tobytes(), np.fromiter(counts.values(), "<i4", len(counts)).tobytes()))
            yield pd.DataFrame(rows, columns=["size", "terms", "counts"]).assign(doc=batch["doc"].to_numpy(), known=batch["known"].to_numpy())

    # A missing key travels as 0 with a mark, so that large keys stay whole numbers.
    named = docs.select(
        F.coalesce(F.col(key).cast("long"), F.lit(0)).alias("doc"), F.col(key).isNotNull().alias("known"), F.col(text).alias("text")
    )
    return named.mapInPandas(run, "doc long, known boolean, size long, terms binary, counts binary")


def documents_with(counts: DataFrame, size: int) -> np.ndarray:
    """By term, the number of documents that hold it."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        found = np.zeros(size, np.int64)
        for batch in batches:
            found += np.bincount(np.frombuffer(b"".join(batch["terms"]), "<i4"), minlength=size)
        yield pd.DataFrame({"term": np.flatnonzero(found), "n": found[found > 0]})

    held = np.zeros(size, np.int64)
    for row in counts.select("terms").mapInPandas(run, "term long, n long").groupBy("term").agg(F.sum("n").alias("n")).collect():
        held[row.term] = row.n
    return held


def hierarchy(lowest: np.ndarray) -> list[np.ndarray]:
    """Levels of coordinate maxima from ``lowest`` up to few nodes; ``FAN`` neighbours share a parent."""
    levels = [lowest]
    while len(levels[-1]) > FAN:
        levels.append(np.maximum.reduceat(levels[-1], np.arange(0, len(levels[-1]), FAN)))
    return levels


def alike(held: np.ndarray, frequent: np.ndarray) -> np.ndarray:
    """An order in which neighbours share frequent terms, so that their parents' maxima stay low."""
    return np.lexsort(held[:, frequent].T[::-1])


class Search:
    """The best documents of each item among those given so far."""

    def __init__(self, items: list[np.ndarray], weights: np.ndarray, held: np.ndarray, documents_: int, terms: int, best: int):
        self.frequent = np.argsort(-held, kind="stable")[:24]
        lowest = np.zeros((len(items), len(weights)))
        for i, own in enumerate(items):
            lowest[i, own] = 1
        self.order = alike(lowest, self.frequent)
        self.items = hierarchy(lowest[self.order])
        self.weights, self.documents, self.terms = weights, documents_, terms
        self.scores, self.docs = np.zeros((len(items), best)), np.full((len(items), best), np.iinfo(np.int64).max)
        self.scored = 0

    def accepted(self, level: int) -> np.ndarray:
        """By item node, the least score that one of its items would still take."""
        least = np.maximum(self.scores[:, -1], 1)
        for _ in range(level):
            least = np.minimum.reduceat(least, np.arange(0, len(least), FAN))
        return least

    def add(self, docs: np.ndarray, sizes: np.ndarray, terms: np.ndarray, counts: np.ndarray, ends: np.ndarray) -> None:
        """Documents with their sizes, and their terms' numbers and counts end to end."""
        norm = 50 + 50 * sizes * self.documents // max(self.terms, 1)
        owner = np.repeat(np.arange(len(docs)), np.diff(ends, prepend=0))
        tf = counts.astype(np.int64)
        values = self.weights[terms] * (1_000_000_000 * tf // (1000 * tf + 20 * norm[owner]))
        marks = np.zeros((len(docs), len(self.frequent)), bool)
        for column, term in enumerate(self.frequent):
            marks[owner[terms == term], column] = True
        order = np.lexsort((sizes, *marks.T[::-1]))
        place = np.empty(len(docs), np.int64)
        place[order] = np.arange(len(docs))
        sort = np.argsort(place[owner], kind="stable")
        owner, terms, values = place[owner][sort], terms[sort], values[sort]
        lowest = np.zeros((-(-len(docs) // LEAF), len(self.weights)))
        np.maximum.at(lowest, (owner // LEAF, terms), values)
        self.levels, self.ids = hierarchy(lowest), docs[order]
        self.own = owner, terms, values, np.searchsorted(owner, np.arange(0, len(docs) + LEAF, LEAF))
        top = len(self.levels) - 1
        for node in range(len(self.levels[top])):
            self._visit(top, node, len(self.items) - 1, np.arange(len(self.items[-1])))

    def _visit(self, level: int, node: int, depth: int, wanted: np.ndarray) -> None:
        """Compare a document node with item nodes, then their children where the bound allows a new result."""
        bounds = self.items[depth][wanted] @ self.levels[level][node]
        wanted = wanted[bounds >= self.accepted(depth)[wanted]]
        if not len(wanted):
            return
        if depth:
            below = (wanted[:, None] * FAN + np.arange(FAN)).ravel()
            self._visit(level, node, depth - 1, below[below < len(self.items[depth - 1])])
        elif level:
            for child in range(node * FAN, min(node * FAN + FAN, len(self.levels[level - 1]))):
                self._visit(level - 1, child, 0, wanted)
        else:
            self._score(node, wanted)

    def _score(self, leaf: int, wanted: np.ndarray) -> None:
        owner, terms, values, starts = self.own
        part = slice(starts[leaf], starts[leaf + 1])
        ids = self.ids[leaf * LEAF : (leaf + 1) * LEAF]
        columns, column = np.unique(terms[part], return_inverse=True)
        matrix = np.zeros((len(columns), len(ids)))
        matrix[column, owner[part] - leaf * LEAF] = values[part]
        # Whole numbers far below 2 ** 53: sums are exact in any order.
        scores = self.items[0][np.ix_(wanted, columns)] @ matrix
        self.scored += scores.size
        better = scores.max(axis=1) >= np.maximum(self.scores[wanted, -1], 1)
        wanted, scores = wanted[better], scores[better]
        joined = np.hstack([self.scores[wanted], scores])
        docs = np.hstack([self.docs[wanted], np.broadcast_to(ids, scores.shape)])
        first = np.lexsort((docs, -joined), axis=1)[:, : self.scores.shape[1]]
        self.scores[wanted], self.docs[wanted] = np.take_along_axis(joined, first, 1), np.take_along_axis(docs, first, 1)

    def found(self) -> Iterator[tuple[int, np.ndarray, np.ndarray]]:
        """By item: documents and scores."""
        for row, item in enumerate(self.order):
            keep = self.scores[row] > 0
            yield int(item), self.docs[row][keep], self.scores[row][keep].astype(np.int64)


def search_block(counts: DataFrame, items: dict[int | None, list[int]], size: int, best: int) -> DataFrame:
    """``item, doc, score``: each task's best documents for each item."""
    total = counts.agg(F.count(F.when(F.col("size") > 0, 1)).alias("n"), F.coalesce(F.sum("size"), F.lit(0)).alias("l")).first()
    held, names = documents_with(counts, size), list(items)
    weights = np.array([math.floor(1000 * math.log((2 * total.n + 2) / (2 * int(n) + 1))) for n in held], np.int64)
    own = [np.array(items[name], np.int64) for name in names]
    rows_held = max(LEAF, HELD // max(size, 1) * LEAF)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        search = Search(own, weights, held, total.n, total.l, best)
        for batch in batches:
            batch = batch[batch["terms"].str.len() > 0]
            for at in range(0, len(batch), rows_held):
                part = batch.iloc[at : at + rows_held]
                ids = np.where(part["known"], part["doc"], np.iinfo(np.int64).min)
                terms, many = np.frombuffer(b"".join(part["terms"]), "<i4"), np.frombuffer(b"".join(part["counts"]), "<i4")
                search.add(ids, part["size"].to_numpy(), terms, many, part["terms"].str.len().to_numpy().cumsum() // 4)
        for item, docs, scores in search.found():
            if len(docs):
                yield pd.DataFrame({"item": pd.array([names[item]] * len(docs), "Int64"), "doc": docs, "score": scores})

    return counts.mapInPandas(run, "item long, doc long, score long")


def search_documents(
    docs: DataFrame, items: DataFrame, best: int = BEST, key: str = "doc_id", item_key: str = "item_id", text: str = "text"
) -> DataFrame:
    """Each item's ``best`` documents by score, as item, ``rank`` from 1, document and ``score``.

    A term counts by how few documents hold it, with less for repeats and for
    long documents.  Equal scores rank by ascending document key, a missing key
    first.  Items without a term that some document holds have no rows; rows
    that repeat an item's key are one item, repeated documents rank one by one.
    Either table may be empty.  Keys are whole numbers; other columns are not read.
    """
    ship_package(docs.sparkSession)
    pairs = stored(item_terms(items, item_key, text), "item-terms")
    blocks = -(-pairs.count() // TERMS)
    found = []
    for block in range(blocks):
        own: dict[int | None, list[int]] = {}
        terms: dict[bytes, int] = {}
        for row in pairs.where(F.pmod(F.xxhash64("item"), F.lit(blocks)) == block).toLocalIterator():
            own.setdefault(row.item, []).append(terms.setdefault(bytes(row.term), len(terms)))
        if own:
            counts = stored(term_counts(docs, terms, key, text), "term-counts")
            found.append(stored(search_block(counts, own, len(terms), best), "best-of-tasks"))
    if not found:
        found = [docs.sparkSession.createDataFrame([], "item long, doc long, score long")]
    every = found[0]
    for more in found[1:]:
        every = every.unionByName(more)
    ranked = every.withColumn("rank", F.row_number().over(Window.partitionBy("item").orderBy(F.desc("score"), "doc")))
    known = F.when(F.col("doc") != np.iinfo(np.int64).min, F.col("doc"))
    return ranked.where(F.col("rank") <= best).select(F.col("item").alias(item_key), "rank", known.alias(key), "score")


def ranked_documents(spark: SparkSession, data_root: str) -> DataFrame:
    """The 50 best documents for each benchmark item."""
    return search_documents(documents(spark, data_root), spark.read.parquet(f"{data_root}/benchmark.parquet"))
