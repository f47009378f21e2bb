"""The corpus pipeline over real documents and made-up ones with missing and repeated keys, exact and near copies."""

import random
from collections import Counter

import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from litterscope.llm.common import stored


def made_up(rng, n=90):
    return " ".join("".join(rng.choices("aeioulnrst", k=rng.randint(4, 7))) for _ in range(n))


@pytest.fixture
def corpus(spark, sf0001):
    rng = random.Random(12)
    keyless, lone, twice, near, cased = (made_up(rng) for _ in range(5))
    first = 9_000_000
    rows = [
        (None, keyless),
        (None, keyless),
        (None, lone),
        (first + 1, twice),
        (first + 1, twice),
        (first + 2, near),
        (first + 3, near + " more"),
        (first + 4, cased),
        (first + 5, cased.upper()),
        (first + 6, "too short"),
        (first + 7, None),
    ]
    docs = spark.read.parquet(f"{sf0001}/documents.parquet")
    return docs.unionByName(spark.createDataFrame(rows, "doc_id long, text string"), allowMissingColumns=True)


def test_stages_lose_no_text_and_keep_none_twice(spark, sf0001, corpus):
    docs, planted, ids = corpus, {}, {}
    for name, stage in corpus_pipeline.STAGES:
        before, docs = docs, stored(stage(spark, docs, sf0001), "tested-stage")
        if name != "packing":
            assert docs.columns == corpus.columns
            assert docs.exceptAll(before).count() == 0
        ids[name] = Counter(r.doc_id for r in docs.select("doc_id").collect())
        planted[name] = sorted((i or 0) % 1000 for i in ids[name].elements() if i is None or i >= 9_000_000)
    assert planted["quality rules"] == [0, 0, 0, 1, 1, 2, 3, 4, 5]
    assert planted["exact dedup"] == [0, 0, 1, 2, 3, 5]
    assert planted["near duplicates"] == [0, 0, 1, 2, 5]
    assert ids["source mix"][None] == 2
    assert ids["packing"].keys() == ids["source mix"].keys() and ids["packing"][None] == 2
    assert docs.groupBy("sequence_id").agg(F.sum("length").alias("n")).where("n > 2048").count() == 0


def test_empty_table(spark, sf0001, corpus):
    docs = corpus.limit(0)
    for _, stage in corpus_pipeline.STAGES:
        docs = stored(stage(spark, docs, sf0001), "tested-stage")
        assert docs.count() == 0
