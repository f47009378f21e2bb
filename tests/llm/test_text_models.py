"""Packing, near duplicates, toxicity, language, mixing, URL and licence operators on small made-up rows."""

import os
import random
import re
from collections import defaultdict

import numpy as np
import pytest
from pyspark.sql import functions as F

from litterscope.llm import language_id, licence_scan, mixing, ngram_join, packing, toxicity, url_filters


def rows(spark, texts, extra="key string"):
    """Documents with a column whose name an operator also uses inside."""
    return spark.createDataFrame([(i, t, "x") for i, t in enumerate(texts)], f"doc_id long, text string, {extra}")


def test_packing_matches_the_tokenizer(spark):
    from tokenizers import Tokenizer

    folder, capacity = os.environ["TOKENIZER_DIR"], 64
    texts = [None, "", "a", "don't  stop\n\n été 12€ 漢字", "a <|endoftext|>  b<|endoftext|>", " x " * 100, "The river. " * 500, "end", "end"]
    docs = rows(spark, texts, "length string")
    reader = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json"))
    pieces = packing.tokenize_pieces(docs, capacity, folder).cache()
    packed = packing.pack_pieces(pieces, capacity).collect()
    whole, bins = defaultdict(list), defaultdict(list)
    for r in sorted(packed, key=lambda r: (r.doc_id, r.piece)):
        assert r.start == len(whole[r.doc_id]) and len(r.ids) == 4 * r.length
        assert r.length == capacity or r.piece == 0
        whole[r.doc_id] += np.frombuffer(bytes(r.ids), "<u4").tolist()
        bins[r.sequence_id].append((r.offset, r.length))
    assert whole == {i: reader.encode(t or "", add_special_tokens=False).ids + [0] for i, t in enumerate(texts)}
    for parts in bins.values():
        ends = np.cumsum([0] + [n for _, n in sorted(parts)])
        assert [o for o, _ in sorted(parts)] == ends[:-1].tolist() and ends[-1] <= capacity
    joined = packing.sequences(packing.pack_pieces(pieces, capacity)).collect()
    assert sum(len(r.ids) for r in joined) == 4 * sum(map(len, whole.values()))
    assert packing.pack_pieces(pieces.limit(0), capacity).count() == 0


def test_encoder_on_odd_spacing():
    from tokenizers import Tokenizer

    folder, rng = os.environ["TOKENIZER_DIR"], random.Random(9)
    reader, encode = Tokenizer.from_file(os.path.join(folder, "byte_bpe_50k.json")), packing.Encoder(folder)
    for _ in range(3000):
        text = "".join(rng.choice([" ", " ", "\n", "\t", "\u00a0", "a", "the", "'s", "7", "!", "½", "é"]) for _ in range(rng.randint(0, 12)))
        assert np.frombuffer(encode(text), "<u4").tolist() == reader.encode(text, add_special_tokens=False).ids, repr(text)


def test_plan_equals_best_fit_one_by_one():
    rng = random.Random(5)
    for _ in range(30):
        capacity = rng.randint(5, 60)
        lengths = [rng.randint(1, capacity) for _ in range(rng.randint(1, 300))]
        free = []
        for length in sorted(lengths, reverse=True):
            fits = [i for i, f in enumerate(free) if f >= length]
            if fits:
                free[min(fits, key=lambda i: free[i])] -= length
            else:
                free.append(capacity - length)
        slots = packing.plan_slots({n: lengths.count(n) for n in lengths}, capacity)
        used = defaultdict(list)
        for length, _, ranks, first, offset in slots:
            for i in range(ranks):
                used[first + i].append((offset, length))
        assert len(used) == len(free) and sum(len(v) for v in used.values()) == len(lengths)
        assert all(sum(n for _, n in v) == max(o + n for o, n in v) <= capacity for v in used.values())


def shingles(text):
    words = re.findall(r"[^\W_]+", (text or "").lower())
    return {tuple(words[i : i + 5]) for i in range(max(1, len(words) - 4))} if words else set()


def test_texts_that_share_boilerplate_are_no_candidates(spark):
    rng = random.Random(4)
    notice = " ".join(f"n{i}" for i in range(70))
    texts = [notice + " " + " ".join(f"w{rng.randint(0, 9999)}" for _ in range(50)) for _ in range(300)]
    sketches = ngram_join.sketch(rows(spark, texts + texts[:1]), "doc_id", "text").cache()
    in_buckets = sketches.select(F.explode("bands").alias("band")).groupBy("band").count().where("count > 2")
    assert in_buckets.count() > 0
    assert sorted(map(tuple, ngram_join.candidate_groups(sketches).collect())) == [(0, 0), (300, 0)]


def test_near_duplicates_equal_brute_force(spark, monkeypatch):
    rng = random.Random(3)
    texts = [None, "", "!!", "one two", "One, two!"]
    for _ in range(6):
        base = [f"w{rng.randint(0, 400)}" for _ in range(rng.randint(30, 160))]
        for _ in range(60 if not texts[5:] else 5):
            copy = base[:]
            for _ in range(rng.randint(0, 4)):
                copy[rng.randrange(len(copy))] = f"v{rng.randint(0, 99)}"
            texts.append(" ".join(copy))
    sets = [shingles(t) for t in texts]
    near = [[j for j, b in enumerate(sets) if j != i and a and b and 5 * len(a & b) >= 4 * len(a | b)] for i, a in enumerate(sets)]
    label = list(range(len(texts)))
    for _ in label:
        label = [min([label[i], *(label[j] for j in near[i])]) for i in range(len(label))]
    docs = rows(spark, texts)
    monkeypatch.setattr(ngram_join, "BLOCK", 16)
    monkeypatch.setattr(ngram_join, "SKETCHES", 20)
    got = sorted(map(tuple, ngram_join.near_duplicates(docs).collect()))
    assert got == [(i, label[i], len(near[i])) for i in range(len(texts))]
    assert ngram_join.near_duplicates(docs.limit(0)).count() == 0


def test_automaton_equals_edit_distance():
    def edits(a, b):
        row = list(range(len(b) + 1))
        for i, x in enumerate(a, 1):
            row = [i] + [0] * len(b) if (last := row) else row
            for j, y in enumerate(b, 1):
                row[j] = min(last[j] + 1, row[j - 1] + 1, last[j - 1] + (x != y))
        return row[-1]

    rng = random.Random(1)
    words = ["".join(rng.choice("abc") for _ in range(rng.randint(1, 11))) for _ in range(600)]
    terms, automaton = words[:40], toxicity.LexiconAutomaton(sorted(set(words[:40])))
    for word in words:
        near = [(edits(word, t), t) for t in terms if edits(word, t) <= toxicity.allowed_edits(t)]
        assert automaton.match(word) == (min(near)[::-1] if near else None), word


def test_toxicity(spark):
    # Made-up insults and sentences.
    rng = random.Random(2)
    plain = lambda: " ".join(f"word{rng.randint(0, 3000)}" for _ in range(30))
    data = [(i, plain() + (f" {rng.choice(['blorgface', 'snarkwit'])} " if i % 4 == 0 else " ") + plain(), int(i % 4 == 0)) for i in range(400)]
    labelled = spark.createDataFrame([*data, (900, None, 1), (901, "", None)], "doc_id long, text string, toxic int")
    docs = rows(spark, ["you blorgfcae", 'he said "blorgface" to them', "", None, plain() * 900, "you Sn4rkwit"], "score string")
    got = {r.doc_id: r for r in toxicity.score_toxicity(docs, labelled).collect()}
    assert [got[i].predicted for i in range(6)] == [1, 0, 0, 0, 0, 1]
    assert got[1].quoted_hits == 1 and all(0 <= r.score <= 1 for r in got.values())
    assert {r.predicted for r in toxicity.score_toxicity(docs, labelled.limit(0)).collect()} == {0}


def test_quotation_marks_and_apostrophes():
    # Made-up sentences.
    score = toxicity.scorer({"loser": 0.99}, {}, prior=0.01)
    direct = ["You’re a loser and you’ll stay one", '"Hi," they said to me there and then: what a loser he is. Then came "bye"', "a loser", "‘Yes’ loser ‘no’"]
    quoted = ["they yelled “loser” at me", 'a "loser", they yelled', "on cria « loser » dans la rue", "man rief „loser“ herüber", "‘you loser’"]
    assert [score(text)[1:] for text in direct + quoted] == [(1, 0)] * 4 + [(0, 1)] * 5
    assert score("loser " + "x" * 80 + " said")[1:] == (0, 1)


def test_terms_that_clean_texts_quote_are_learned(spark):
    # Made-up insults and sentences.
    rng = random.Random(8)
    plain = lambda: " ".join(f"word{rng.randint(0, 3000)}" for _ in range(20))
    data = [(f"{plain()} blorgface {plain()}", 1) for _ in range(60)] + [(f'{plain()} "blorgface" {plain()}', 0) for _ in range(20)]
    data += [(plain(), 0) for _ in range(300)]
    labelled = spark.createDataFrame(data, "text string, toxic int")
    assert toxicity.learn_lexicon(labelled).keys() == {"blorgface"}


def test_misspelled_terms_with_harmless_neighbours():
    # Made-up sentences.
    harmless = {"closer": ("loser", 40), "lower": ("loser", 90), "crash": ("trash", 30), "brash": ("trash", 4)}
    score = toxicity.scorer({"loser": 0.99, "trash": 0.99}, harmless, prior=0.01)
    assert all(score(text)[0] >= 0.5 for text in ("you looser", "you tr4sh", "what a trassh"))
    assert all(score(text)[1:] == (0, 0) for text in ("come closer", "a lower bridge", "a brash crash"))
    rare = toxicity.scorer({"loser": 0.99}, {w: ("loser", 1) for w in ("closer", "lower", "poser")}, prior=0.01)
    assert 0.01 < rare("a looser knot")[0] < 0.5


def test_forward_sum_equals_all_segmentations():
    pieces, chances = ["▁", "▁a", "a", "ab", "b", "ba", "aba"], np.arange(1, 8)[:, None] / 28.0

    def total(text):
        return 1.0 if not text else sum(c[0] * total(text[len(p) :]) for p, c in zip(pieces, chances) if text.startswith(p))

    words = ["a", "ab", "aba", "bab", "abab"]
    got = language_id.Lattice(pieces).forward(words, chances)[:, 0]
    assert np.allclose(got, [np.log(total("▁" + w)) for w in words], atol=1e-3)


def test_languages(spark):
    speech = {"en": "the river was full of things that people threw away", "fr": "la rivière était pleine de choses que les gens jettent"}
    labelled = spark.createDataFrame([(i, t, k) for i, (k, t) in enumerate([*speech.items()] * 5)] + [(99, "abc", None)], "doc_id long, text string, lang string")
    docs = rows(spark, ["people of the river", "les gens de la rivière", None, "12 ! ½²", "the" * 5000], "lang string")
    got = {r.doc_id: r for r in language_id.identify_languages(docs, labelled).collect()}
    assert [got[i].lang_pred for i in range(5)] == ["en", "fr", "und", "und", "en"]


def test_mix_reaches_its_targets(spark):
    rng = random.Random(4)
    made = []
    for i in range(3000):
        p = rng.random() ** 4
        made.append((i, rng.randint(1, 500), [1 - p, p * 0.3, p * 0.7]))
    rated = mixing.fit_rates(spark.createDataFrame(made, "doc_id long, tokens long, posterior array<double>"), {"a": 0.9, "b": 0.05, "c": 0.05})
    sums = rated.agg(*[F.sum(F.col("tokens") * F.col("rate") * F.col("posterior")[k]) for k in range(3)]).first()
    assert sums[2] / sum(sums) < 0.07 and sums[0] / sum(sums) > 0.88
    assert rated.where("rate < 0 OR rate > 1").count() == 0
    labels = spark.createDataFrame([(0, None, 1)], "doc_id long, quality int, toxic int")
    assert mixing.mix(rows(spark, ["a b", None, ""], "tokens string"), labels).where("taken").count() == 3


def test_mix_ends_only_where_no_rates_come_closer(spark):
    rng = np.random.default_rng(6)
    p, tokens, wanted = rng.dirichlet([0.9, 0.05, 0.05], 4000), rng.integers(1, 500, 4000), np.array([0.97, 0.02, 0.01])
    made = [(i, int(t), x.tolist()) for i, (t, x) in enumerate(zip(tokens, p))]
    rated = mixing.fit_rates(spark.createDataFrame(made, "doc_id long, tokens long, posterior array<double>"))
    rate = np.array([r.rate for r in rated.orderBy("doc_id").collect()])
    supply, totals, overlap = tokens @ p, (tokens * rate) @ p, (p.T * tokens) @ p
    goal = np.minimum(wanted / 0.97 * supply[0], supply)
    slope = p @ np.linalg.solve(overlap, totals - goal)
    promised = tokens @ (slope * rate - np.minimum(slope, 0))
    assert np.sqrt(promised * overlap.diagonal().max()) <= 1.01 * mixing.ENOUGH * goal.sum()


def test_urls(spark):
    urls = {
        "http://WWW.Example.com/en/1?x=/net/": ("www.example.com/en/", "allow"),
        "https://m.example.com/en/1": ("example.com/en/", "block"),
        "https://a.com/": ("com/", "allow"),
        "https://a.com": (None, "allow"),
        "x://b.net/es/": ("net/es/", "block"),
        "x://b.net/ES/": (None, "allow"),
        "x://notexample.com/en/": ("com/", "allow"),
        "x://ads.b.org/": (None, "block"),
        "x://uploads.b.org/roads/": (None, "allow"),
        "no scheme.com/en/": (None, "allow"),
    }
    pages = spark.createDataFrame([*enumerate(urls), (98, None), (99, "")], "page_id long, url string").withColumn("host", F.lit("x"))
    got = {r.page_id: r for r in url_filters.judge_urls(pages).collect()}
    assert [(got[i].rule, got[i].verdict) for i in range(len(urls))] == list(urls.values())
    assert (got[0].host, got[0].path, got[98].host, got[99].path) == ("www.example.com", "/en/1", "", "")


def test_unwanted_hosts(spark):
    # Made-up host names.
    unwanted = ["royal-poker.net/a", "bigcasino24.org/", "free.porntube.net", "my-sex.org:80/", "hot.xxx/", "cheap-pharmacy.net/", "buyviagra.org/x", "pills.co/", "link-farm.info/", "spam.net/", "payday-loan.org/", "get-rich.info/"]
    harmless = ["essex.ac.uk/", "pornic.fr/", "specialist.org/", "adult-education.org/", "alphabet.org/", "news.org/casino-history/", "pharmacy.org/", "spam-filter.org/", "a.b/", "abc"]
    pages = spark.createDataFrame([*enumerate(f"https://{place}" for place in unwanted + harmless)], "page_id long, url string")
    got = {r.page_id: r.verdict for r in url_filters.judge_urls(pages).collect()}
    assert [got[i] for i in range(len(got))] == ["block"] * len(unwanted) + ["allow"] * len(harmless)


def test_licences(spark):
    texts = ["A line.\nReleased under the MIT License.\nend", "Your driving license expired.", None, "", "This work is licensed under the GNU General Public License, version 3.", "w " * 30000]
    got = {r.doc_id: [(x.paragraph_no, x.family) for x in r.licences] for r in licence_scan.scan_licences(rows(spark, texts, "family string")).collect()}
    assert got == {0: [(1, "mit")], 1: [(0, "unknown")], 2: [], 3: [], 4: [(0, "gpl")], 5: []}


def test_licence_texts_over_several_lines(spark):
    texts = [
        "import os\n\n# Redistribution and use in source and binary forms, with or without\n# modification, are permitted provided that the following conditions\n# are met:\n",
        "Permission is hereby granted, free of charge, to any person obtaining a copy\nof this software and associated documentation files (the \"Software\"), to deal\nin the Software without restriction, including without limitation the rights\nto use, copy, modify, merge, publish, distribute, sublicense, and/or sell\ncopies of the Software, and to permit persons to whom the Software is\nfurnished to do so, subject to the following conditions:",
        "A story.\n\nThis program is free software: you can redistribute it and/or modify\nit under the terms of the GNU General Public\nLicense as published by the Free Software Foundation, either version 3 of the\nLicense, or any later version.\nThe end.",
        "The museum shows the source of the river and without\nwarrant the police could not search the house.",
    ]
    got = {r.doc_id: [(x.paragraph_no, x.family) for x in r.licences] for r in licence_scan.scan_licences(rows(spark, texts)).collect()}
    assert got == {0: [(2, "bsd")], 1: [(0, "mit")], 2: [(2, "gpl")], 3: [(0, "unknown")]}


def test_notices_without_the_usual_wording(spark):
    texts = ["Released under the GNU GPL v3.", "The river was calm.\n\nDistributed under the GNU GPL v3.\nMany thanks.", "An ordinary day."]
    got = {r.doc_id: [(x.paragraph_no, x.family) for x in r.licences] for r in licence_scan.scan_licences(rows(spark, texts)).collect()}
    assert got == {0: [(0, "gpl")], 1: [(2, "gpl")], 2: []}


def test_notice_wording_is_searched_once_a_text(spark):
    plan = licence_scan.passages(rows(spark, ["A line.\nAnother line."]), "doc_id", "text")._jdf.queryExecution().optimizedPlan().toString()
    above, _, below = plan.partition("Generate explode")
    assert "AS _worded" in below and "AS _worded" not in above


def test_every_wording_of_notices_is_found(spark):
    wordings = [
        "LICENSE", "licence", "copyright", "rights\n# reserved", "Creative Commons", "cc0", "CC BY", "cc 4 by", "hereby granted", "redistribution and use", "Redistributions of source",
        "redistributions in binary", "Free Software", "source code form", "copy of the MPL", "provided by them as is", "without warranty", "endorse or promote products",
    ]
    found = licence_scan.passages(rows(spark, [f"A day, {wording}!" for wording in wordings] + ["An accident by night."]), "doc_id", "text")
    assert {r.doc_id for r in found.where("cue").collect()} == set(range(len(wordings)))
