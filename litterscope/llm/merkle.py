"""Merkle trees over data sets, kept as an append log of nodes in postorder.

Builders take aligned blocks of leaves and write each node as soon as its
children are done.  Where a node ends up in a tree's log follows from the sizes
of the subtrees before it, so a proof reads its siblings by position and no
node stores links.  All digests are lower-case hexadecimal SHA-256, and a parent
is the digest of its children's text.
"""

from __future__ import annotations

import hashlib
from functools import cache

import pandas as pd
import pyarrow as pa
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.functions.ordering import dense_sequence
from litterscope.llm.common import documents, stored
from litterscope.llm.exact_dedup import LOWER, UPPER
from litterscope.session import ship_package

#: Children of a node, levels that one builder completes, and the entries it therefore takes.
FAN, LEVELS = 8, 4
BLOCK = FAN**LEVELS
#: Characters of a digest.
DIGEST = 64
STEP = "array<struct<left:string,right:string>>"


def record_digest(*fields: Column) -> Column:
    """Digest of a row: each field as its length in bytes, a colon and its text, or ``-`` if null."""
    texts = [field.cast("string") for field in fields]
    return F.sha2(F.concat(*[F.coalesce(F.concat(F.octet_length(t).cast("string"), F.lit(":"), t), F.lit("-")) for t in texts]), 256)


def digest(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def height(leaves: int) -> int:
    """Levels above the leaves."""
    levels = 0
    while FAN**levels < leaves:
        levels += 1
    return levels


def position(level: int, index: int, leaves: int) -> int:
    """Place in the log of the node ``index`` of ``level``: the number of nodes completed before it.

    These are the leaves up to the node's last one, the nodes on its own level
    and below over them, and those above that ended earlier.
    """
    end = min((index + 1) * FAN**level, leaves)
    return end - 1 + sum(-(-end // FAN**above) - (above > level) for above in range(1, height(leaves) + 1))


def completed(entries: list[str], levels: int) -> list[tuple[int, int, str]]:
    """``(level, index, digest)`` of the entries and all nodes over them, in the order of completion."""
    log, runs, counts = [], [[] for _ in range(levels + 1)], [0] * (levels + 1)

    def add(level: int, node: str) -> None:
        log.append((level, counts[level], node))
        counts[level] += 1
        runs[level].append(node)
        if level < levels and len(runs[level]) == FAN:
            close(level)

    def close(level: int) -> None:
        run, runs[level] = runs[level], []
        add(level + 1, digest("".join(run)))

    for entry in entries:
        add(0, entry)
    for level in range(levels):
        if runs[level]:
            close(level)
    return log


def leaves_in_order(records: DataFrame, order: list[str]) -> DataFrame:
    """Add each row's ``place`` within its ``tree`` by ``order``, and the tree's number of ``leaves``.

    Rows are dealt into ranges of the order, so the largest tree spreads over
    all tasks; only counts by range are ever combined.
    """
    keys = ["tree", *order]
    ranged = stored(records.repartitionByRange(*keys).withColumn("_range", F.spark_partition_id()), "leaf-ranges")
    placed = dense_sequence(ranged, ["tree"], "_range", F.struct(*order), "place").drop("_range")
    return placed.join(ranged.groupBy("tree").agg(F.count("*").alias("leaves")), "tree")


def append_log(leaves: DataFrame) -> DataFrame:
    """The log of all trees as runs of nodes: ``tree, leaves, level, index, start, nodes``.

    ``nodes`` holds digests end to end from position ``start`` on; the last one
    is the node ``index`` of ``level``.  A block's subtree is one run.  Nodes
    over several blocks are built in further passes and are runs of their own.
    """

    def builder(base: int):
        def build(rows: pd.DataFrame) -> pd.DataFrame:
            rows = rows.sort_values("place")
            tree, total, first = rows["tree"].iloc[0], int(rows["leaves"].iloc[0]), int(rows["place"].iloc[0])
            log = completed(rows["digest"].tolist(), min(LEVELS, height(total) - base))
            if base:
                found = [(base + up, first // FAN**up + i, node) for up, i, node in log if up]
                made = [(tree, total, level, i, position(level, i, total), node) for level, i, node in found]
            else:
                up = log[-1][0]
                made = [(tree, total, up, first // FAN**up, position(0, first, total), "".join(node for _, _, node in log))]
            return pd.DataFrame(made, columns=["tree", "leaves", "level", "index", "start", "nodes"])

        return build

    spark = leaves.sparkSession
    ship_package(spark)
    entries, base, parts = leaves.select("tree", "leaves", "place", "digest"), 0, []
    tallest = height(leaves.agg(F.max("leaves")).first()[0] or 0)
    while base == 0 or base < tallest:
        blocks = entries.groupBy("tree", F.expr(f"place div {BLOCK}"))
        schema = "tree string, leaves long, level int, index long, start long, nodes string"
        parts.append(stored(blocks.applyInPandas(builder(base), schema), "merkle-log"))
        base += LEVELS
        entries = parts[-1].where((F.col("level") == base) & (F.col("leaves") > FAN**base)).select(
            "tree", "leaves", F.col("index").alias("place"), F.substring("nodes", -DIGEST, DIGEST).alias("digest")
        )
    whole = parts[0]
    for part in parts[1:]:
        whole = whole.unionByName(part)
    return whole


def last_nodes(log: DataFrame) -> DataFrame:
    """``tree, position, digest`` of each run's last node."""
    at = F.col("start") + F.length("nodes") / DIGEST - 1
    return log.select("tree", at.cast("long").alias("position"), F.substring("nodes", -DIGEST, DIGEST).alias("digest"))


def roots(log: DataFrame) -> DataFrame:
    """``tree, root``: the last node of each tree's log."""
    return last_nodes(log).groupBy("tree").agg(F.max_by("digest", "position").alias("root"))


def steps_above_blocks(log: DataFrame) -> DataFrame:
    """``tree, block, above``: the siblings on the way from each block's subtree to the root, read from the log by position."""

    def addresses(batches):
        for batch in batches:
            rows = []
            for tree, total, block in batch.itertuples(index=False):
                for level in range(LEVELS, height(total)):
                    own = block // FAN ** (level - LEVELS)
                    first, size = own - own % FAN, -(-total // FAN**level)
                    rows += [(tree, block, level, i - own, position(level, i, total)) for i in range(first, min(first + FAN, size))]
            yield pd.DataFrame(rows, columns=["tree", "block", "level", "side", "position"])

    tall = log.where((F.col("level") == LEVELS) & (F.col("leaves") > BLOCK)).select("tree", "leaves", F.col("index").alias("block"))
    wanted = tall.mapInPandas(addresses, "tree string, block long, level int, side long, position long")
    found = wanted.join(last_nodes(log), ["tree", "position"])
    run = F.sort_array(F.collect_list(F.struct("side", "digest")))

    def text(keep) -> Column:
        return F.array_join(F.transform(F.filter("run", keep), lambda node: node["digest"]), "")

    levels = found.groupBy("tree", "block", "level").agg(run.alias("run")).select(
        "tree", "block", F.struct("level", text(lambda n: n["side"] < 0).alias("left"), text(lambda n: n["side"] > 0).alias("right")).alias("step")
    )
    path = F.transform(F.sort_array(F.collect_list("step")), lambda s: F.struct(s["left"].alias("left"), s["right"].alias("right")))
    return levels.groupBy("tree", "block").agg(path.alias("above"))


def with_proofs(leaves: DataFrame, log: DataFrame, beyond: DataFrame | None = None) -> DataFrame:
    """Add ``proof`` to leaves: by level from the bottom, the siblings' digests to the ``left`` and to the ``right``.

    ``beyond`` (``tree, proof``) continues the way from a tree's root.
    """
    none = F.array().cast(STEP)
    runs = log.where(F.col("level") <= LEVELS).select("tree", F.col("index").alias("block"), "start", "nodes")
    ways = runs.select("tree", "block").join(steps_above_blocks(log), ["tree", "block"], "left").withColumn("above", F.coalesce("above", none))
    if beyond is not None:
        ways = ways.join(beyond.select("tree", F.col("proof").alias("_beyond")), "tree").select(
            "tree", "block", F.concat("above", "_beyond").alias("above")
        )
    runs = runs.join(ways, ["tree", "block"])
    names = leaves.columns

    def extract(rows: pa.Table, run: pa.Table) -> pa.Table:
        total, start, nodes = rows["leaves"][0].as_py(), run["start"][0].as_py(), run["nodes"][0].as_py()
        above, levels = run["above"][0].as_py(), min(LEVELS, height(total))

        @cache
        def node(level: int, index: int) -> str:
            at = DIGEST * (position(level, index, total) - start)
            return nodes[at : at + DIGEST]

        @cache
        def step(level: int, own: int) -> dict[str, str]:
            first, size = own - own % FAN, -(-total // FAN**level)
            left, right = range(first, own), range(own + 1, min(first + FAN, size))
            return {"left": "".join([node(level, i) for i in left]), "right": "".join([node(level, i) for i in right])}

        proofs = [[step(level, place // FAN**level) for level in range(levels)] + above for place in rows["place"].to_pylist()]
        kind = pa.list_(pa.struct([("left", pa.string()), ("right", pa.string())]))
        return rows.select(names).append_column("proof", pa.array(proofs, kind))

    fields = ", ".join(f"`{f.name}` {f.dataType.simpleString()}" for f in leaves.schema)
    left = leaves.withColumn("block", F.expr(f"place div {BLOCK}")).groupBy("tree", "block")
    return left.cogroup(runs.groupBy("tree", "block")).applyInArrow(extract, f"{fields}, proof {STEP}")


def folded(leaf: Column, proof: Column) -> Column:
    """The root that a leaf and its proof lead to."""
    return F.aggregate(proof, leaf, lambda node, step: F.sha2(F.concat(step["left"], node, step["right"]), 256))


def manifest(records: DataFrame, key: str, tree: str) -> DataFrame:
    """Rows with their proofs in a tree of trees: one tree for each value of ``tree``, and one over their roots.

    ``records`` has ``digest`` and any other columns.  Leaves follow ``key``,
    nulls first; equal keys follow their digest.  Trees follow their value's
    bytes, null first.  Adds ``subroot``, ``root`` and ``proof``.  An empty table
    gives an empty result.
    """
    others = [name for name in records.columns if name not in (key, "digest")]
    named = records.select(
        F.coalesce(F.concat(F.lit("="), F.col(tree).cast("string")), F.lit("")).alias("tree"),
        F.col(key).alias("_key"),
        "digest",
        F.monotonically_increasing_id().alias("_row"),
        *[F.col(name).alias(f"_own_{i}") for i, name in enumerate(others)],
    )
    leaves = stored(leaves_in_order(stored(named, "merkle-leaves"), ["_key", "digest", "_row"]), "ordered-leaves")
    log = append_log(leaves)
    subroots = roots(log).select(F.lit("").alias("tree"), F.col("tree").alias("_name"), F.col("root").alias("digest"))
    tops = stored(leaves_in_order(subroots, ["_name"]), "subroots")
    top_log = append_log(tops)
    crown = with_proofs(tops, top_log).join(roots(top_log), "tree").select(
        F.col("_name").alias("tree"), F.col("digest").alias("subroot"), "root", "proof"
    )
    crown = stored(crown, "subroot-proofs")
    proved = with_proofs(leaves, log, crown).join(crown.select("tree", "subroot", "root"), "tree")
    return proved.select(F.col("_key").alias(key), "digest", *[F.col(f"_own_{i}").alias(n) for i, n in enumerate(others)], "subroot", "root", "proof")


def document_manifest(spark: SparkSession, data_root: str) -> DataFrame:
    """Every document's leaf and proof in a manifest by language, checked against altered copies.

    A third of the documents, chosen by a checksum of the id, is checked with
    its text lower-cased: where that changes the text, the proof must fail.
    """
    altered = F.when(F.crc32(F.col("doc_id").cast("string")) % 3 == 0, F.translate("text", UPPER, LOWER)).otherwise(F.col("text"))
    others = [F.col(name) for name in ("doc_id", "source", "lang", "n_chars")]
    records = documents(spark, data_root).select(
        "doc_id", "lang", record_digest(*others, F.col("text")).alias("digest"), record_digest(*others, altered).alias("checked")
    )
    siblings = F.array_join(F.transform("proof", lambda step: F.concat(step["left"], step["right"])), "")
    proved = manifest(records, "doc_id", "lang").withColumn("folded_root", folded(F.col("checked"), F.col("proof")))
    return proved.select(
        "doc_id",
        F.col("digest").alias("leaf"),
        "subroot",
        "root",
        F.sha2(siblings, 256).alias("proof_sha256"),
        "folded_root",
        (F.col("folded_root") == F.col("root")).alias("verified"),
    )
