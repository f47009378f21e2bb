"""The dual-tree search against scores of every pair."""

from __future__ import annotations

import math
import random
import re

import pytest

from litterscope.llm import lexical_search

TERM = re.compile(r"[^\x00-\x2F\x3A-\x40\x5B-\x60\x7B-\x7F]+")
ASCII_LOWER = {c: c + 32 for c in range(65, 91)}


def terms(text):
    return TERM.findall((text or "").translate(ASCII_LOWER))


def every_pair(docs, items, best):
    own = [(key, terms(text)) for key, text in docs]
    n_docs, total = sum(bool(t) for _, t in own), sum(len(t) for _, t in own)
    held = {t: sum(t in w for _, w in own) for t in {t for _, w in own for t in w}}
    rows = []
    for item in {key for key, _ in items}:
        wanted = {t for key, text in items if key == item for t in terms(text)}
        scores = []
        for key, words in own:
            norm, score = 50 + 50 * len(words) * n_docs // total, 0
            for term in wanted & set(words):
                weight = math.floor(1000 * math.log((2 * n_docs + 2) / (2 * held[term] + 1)))
                score += weight * (1_000_000_000 * words.count(term) // (1000 * words.count(term) + 20 * norm))
            if score:
                scores.append((-score, key is not None, key or 0))
        rows += [(item, rank, key if known else None, -score) for rank, (score, known, key) in enumerate(sorted(scores)[:best], 1)]
    return rows


@pytest.mark.parametrize("terms_at_a_time", [lexical_search.TERMS, 40])
def test_results_equal_all_pairs(spark, monkeypatch, terms_at_a_time):
    """Ties, copies, odd separators, missing keys and texts; all items at once and in several blocks."""
    monkeypatch.setattr(lexical_search, "TERMS", terms_at_a_time)
    draw = random.Random(5)
    words = [[f"{a}{i}" for i in range(40)] for a in "abÉx"]
    made = [" ".join(draw.choices(draw.choice(words), [1 / (i + 1) for i in range(40)], k=draw.randint(1, 40))) for _ in range(400)]
    docs = [((1 << 60) + i, t.title() if i % 3 else t.replace(" ", "-\x7f_")) for i, t in enumerate(made)]
    docs += [(7, made[3]), (7, made[3]), (None, made[4]), (9, None), (10, ""), (11, "?!"), (12, "a0 " * 30_000)]
    items = [(i, " ".join(draw.choices(draw.choice(words), k=8))) for i in range(30)] + [(30, None), (31, "unseen"), (2, "x1 x2"), (None, "a1 b2")]
    tables = [spark.createDataFrame(rows, f"{key} long, text string").selectExpr("*", "1 AS rank", "'x' AS score") for key, rows in (("doc_id", docs), ("item_id", items))]
    found = lexical_search.search_documents(*tables, best=7)
    assert found.columns == ["item_id", "rank", "doc_id", "score"]
    assert sorted(map(repr, map(tuple, found.collect()))) == sorted(map(repr, every_pair(docs, items, 7)))


def test_empty_tables(spark):
    docs = spark.createDataFrame([(1, "a b")], "doc_id long, text string")
    items = spark.createDataFrame([(1, "a b")], "item_id long, text string")
    assert lexical_search.search_documents(docs.limit(0), items).count() == 0
    assert lexical_search.search_documents(docs, items.limit(0)).count() == 0
