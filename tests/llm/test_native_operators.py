"""Sharding, url filters, exact duplicates and quality rules against plain Python on small made-up rows."""

import hashlib
import math
import random
import re
import struct
from collections import Counter

import pytest
from pyspark.sql import functions as F

from litterscope.llm import exact_dedup, quality_rules, sharding, url_filters

# Made up for these tests: nulls, empty texts, repeated rows, ties and a long text.
TEXTS = [None, "", "A b", "a B", "Ä b", "ä b", "x", "x", "one two three " * 40 + "\nend\nend", "a " * 60, "w x y z\n\n \nw"]
LONG = " ".join(f"word{i % 900} tail{i}" for i in range(9000))


@pytest.fixture(scope="module")
def docs(spark):
    rows = [(i, t, "extra") for i, t in enumerate([*TEXTS, LONG, LONG])]
    return spark.createDataFrame([*rows, rows[6]], "doc_id long, text string, shard string")


def test_shards(spark, docs):
    rows = sharding.shard_documents(docs).collect()
    assert len(rows) == docs.count()
    for shard in {r.shard for r in rows}:
        assert sorted(r.slot for r in rows if r.shard == shard) == list(range(sum(r.shard == shard for r in rows)))
    many = sharding.shard_documents(spark.range(20_000).selectExpr("id AS doc_id", "CAST(NULL AS STRING) AS text")).collect()
    assert all(r.grown_shard in (r.shard, 8) and r.size == 1 for r in many)
    sizes = Counter(r.shard for r in many)
    assert min(sizes.values()) > 2200 and max(sizes.values()) < 2800
    assert sharding.shard_documents(docs.limit(0)).count() == 0


def test_weights(spark):
    rows = spark.range(20_000).select(sharding.rendezvous_shard(F.col("id"), [1.0, 3.0]).alias("s")).groupBy("s").count()
    share = {r.s: r["count"] / 20_000 for r in rows.collect()}
    assert abs(share[1] - 0.75) < 0.02


def test_shards_equal_one_draw_after_another(spark):
    from xxhash import xxh64_intdigest

    weights, keys = [1.0, 2.5, 0.5, 1.0], [*range(-50, 450), 2**62]

    def shard(key):
        draws = [xxh64_intdigest(struct.pack("<q", key), xxh64_intdigest(struct.pack("<i", i), 42)) >> 11 for i in range(len(weights))]
        return max(range(len(weights)), key=lambda i: -weights[i] / math.log((draws[i] + 0.5) / 2**53))

    rows = spark.createDataFrame([(k,) for k in keys], "k long").select("k", sharding.rendezvous_shard(F.col("k"), weights).alias("s"))
    assert {r.k: r.s for r in rows.collect()} == {k: shard(k) for k in keys}


def test_url_index_finds_what_every_rule_in_turn_finds(spark):
    rng, rules = random.Random(8), [*url_filters.SITES, *url_filters.PATTERNS, *url_filters.HOSTS]
    names = sorted({t.strip("*") for r in rules for t in r.tokens} | {"river", "www", "example", "casinos", "bestpoker", "education", "filter", "viagras"})
    urls = []
    for _ in range(3000):
        host = rng.choice(".-.").join(rng.choices(names, k=rng.randint(1, 3))) + rng.choice([".com", ".net", ".org", ".com:80"])
        urls.append(f"https://{host}" + rng.choice(["", "/", "/en/", "/es/x", "/" + "/".join(rng.choices(names, k=2)) + "/"]) + rng.choice(["", "?ads/", "#x"]))
    pages = spark.createDataFrame(list(enumerate(urls)), "page_id long, url string")
    seen = Counter()
    for r in url_filters.judge_urls(pages).collect():
        place = re.match(r"[^?#]*", urls[r.page_id].split("://", 1)[1])[0]
        hits = [(rule.tier, len(rule.name), rule.name, rule.verdict) for rule in rules if re.search(rule.pattern, place)]
        tier, _, name, verdict = max(hits, default=(0, 0, None, "allow"))
        assert (r.verdict, r.rule, r.pattern) == (verdict, name if tier else None, None if tier else name), urls[r.page_id]
        seen[tier, verdict] += 1
    assert min(seen[1, "allow"], seen[1, "block"], seen[0, "allow"], seen[0, "block"]) > 0


def test_exact_duplicates(docs):
    lower = str.maketrans(exact_dedup.UPPER, exact_dedup.LOWER)
    rows = [(r.doc_id, (r.text or "").translate(lower)) for r in docs.collect()]
    want = []
    for i, t in rows:
        same = [j for j, u in rows if u == t]
        want.append((i, max(same), len(same), i == max(same), hashlib.sha256(t.encode()).hexdigest()))
    assert sorted(map(tuple, exact_dedup.duplicate_groups(docs).collect())) == sorted(want)
    kept = exact_dedup.drop_duplicates(docs)
    assert kept.columns == docs.columns
    assert sorted(r.doc_id for r in kept.collect()) == sorted(w[0] for w in want if w[3])
    assert exact_dedup.duplicate_groups(docs.limit(0)).count() == 0


def figures(text):
    words = re.findall(r"[^\x20\x09-\x0D]+", text or "")
    windows = Counter(zip(words, words[1:], words[2:]))
    covered = {j for i in range(len(words) - 2) if windows[tuple(words[i : i + 3])] > 1 for j in (i, i + 1, i + 2)}
    lines = [x for x in (text or "").split("\n") if re.search(r"[^\x20\x09-\x0D]", x)]
    return len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text or "")), len(lines) - len(set(lines)), len(covered)


def test_quality_ledger(docs):
    ledger = quality_rules.apply_policy(quality_rules.ledger(docs)).collect()
    texts = {r.doc_id: r.text for r in docs.collect()}
    for r in ledger:
        got = (r.n_words, r.word_chars, r.n_symbols, r.n_dup_lines, r.n_repeat_words)
        assert got == figures(texts[r.doc_id]), r.doc_id
        assert r.base_failed == (r.n_words < 50 or 100 * r.n_repeat_words > 50 * r.n_words)
    assert quality_rules.keep_good(docs).columns == docs.columns
    assert {r.doc_id for r in quality_rules.keep_good(docs).collect()} == {r.doc_id for r in ledger if r.kept}


def test_ablation(docs):
    rows = quality_rules.ledger(docs)
    bits = [r.failures for r in rows.collect()]
    for r in quality_rules.ablation(rows).collect():
        bit = quality_rules.mask((r.rule,))
        assert (r.failed, r.failed_alone) == (sum(b & bit != 0 for b in bits), sum(b == bit for b in bits))
