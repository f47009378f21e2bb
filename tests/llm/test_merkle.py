"""The manifest against a tree built level by level in plain Python."""

from __future__ import annotations

import hashlib

import pytest
from pyspark.sql import functions as F

from litterscope.llm import merkle


def sha(text: str) -> str:
    return hashlib.sha256(text.encode()).hexdigest()


def tree(leaves: list[str]) -> tuple[str, list[list[tuple[str, str]]]]:
    """The root and, by leaf, the siblings to the left and right on each level."""
    levels, proofs = [leaves], [[] for _ in leaves]
    while len(levels[-1]) > 1:
        nodes = levels[-1]
        for i in range(len(leaves)):
            own = i // 8 ** (len(levels) - 1)
            first = own - own % 8
            proofs[i].append(("".join(nodes[first:own]), "".join(nodes[own + 1 : first + 8])))
        levels.append([sha("".join(nodes[i : i + 8])) for i in range(0, len(nodes), 8)])
    return levels[-1][0], proofs


def expected(rows: list[tuple]) -> dict[tuple, tuple]:
    """By language and leaf: subroot, root and proof."""
    langs = sorted({r[1] for r in rows}, key=lambda v: (v is not None, (v or "").encode()))
    own = {v: sorted(((r[0] is not None, r[0] or 0), r[2]) for r in rows if r[1] == v) for v in langs}
    trees = {v: tree([leaf for _, leaf in own[v]]) for v in langs}
    root, tops = tree([trees[v][0] for v in langs])
    return {(v, leaf): (trees[v][0], root, way + top) for v, top in zip(langs, tops) for (_, leaf), way in zip(own[v], trees[v][1])}


@pytest.mark.parametrize("leaves", [1, 2, 7, 8, 9, 63, 64, 65, 511, 513, 4097])
def test_positions_follow_the_order_of_completion(leaves):
    log = merkle.completed([str(i) for i in range(leaves)], merkle.height(leaves))
    assert [merkle.position(level, index, leaves) for level, index, _ in log] == list(range(len(log)))
    assert log[-1][2] == tree([str(i) for i in range(leaves)])[0]


def test_manifest_equals_a_plain_tree(spark):
    """Trees over several blocks and builder passes, of one leaf, without a language, and with repeated and null ids."""
    sizes = {"en": 9000, "de": 4096, "é": 65, "z": 1, None: 10, **{f"l{i}": 3 for i in range(9)}}
    rows = [(i * 7 % size if i else None, lang, sha(f"{lang} {i * 7 % size}")) for lang, size in sizes.items() for i in range(size)]
    rows += rows[:2]
    records = spark.createDataFrame(rows, "id long, lang string, digest string").withColumn("extra", F.lit(1 << 60))
    found = merkle.manifest(records, "id", "lang").withColumn("folded", merkle.folded(F.col("digest"), F.col("proof"))).collect()
    wanted = expected(rows)
    assert len(found) == len(rows) and {r.extra for r in found} == {1 << 60}
    for r in found:
        assert r.folded == r.root
        if r.id is not None and not (r.lang == "en" and r.id == rows[1][0]):  # equal leaves have different siblings
            assert (r.subroot, r.root, [tuple(s) for s in r.proof]) == wanted[r.lang, r.digest]


def test_more_levels_than_one_builder_takes(spark, monkeypatch):
    """With small blocks, nodes far above the leaves are found by their positions."""
    monkeypatch.setattr(merkle, "LEVELS", 1)
    monkeypatch.setattr(merkle, "BLOCK", 8)
    rows = [(i, lang, sha(f"{lang} {i}")) for lang, size in {"en": 530, "de": 70}.items() for i in range(size)]
    found = merkle.manifest(spark.createDataFrame(rows, "id long, lang string, digest string"), "id", "lang").collect()
    wanted = expected(rows)
    assert {(r.lang, r.digest): (r.subroot, r.root, [tuple(s) for s in r.proof]) for r in found} == wanted


def test_no_rows_and_altered_rows(spark):
    none = spark.createDataFrame([], "id long, lang string, digest string")
    assert merkle.manifest(none, "id", "lang").count() == 0
    docs = spark.createDataFrame([(1, "Ab"), (2, None)], "id long, text string")
    leaves = docs.select(merkle.record_digest(F.col("id"), F.col("text")).alias("d")).collect()
    assert [r.d for r in leaves] == [sha("1:12:Ab"), sha("1:2-")]
