"""Token counts against the tokenizers library."""

from __future__ import annotations

import os
import random

from tokenizers import Tokenizer

from litterscope.llm.token_counts import VOCABULARY, count_tokens

# Pieces of odd texts, made up for the test: spaces of several kinds, composed and loose accents, special strings.
PIECES = "a b the ing er é é ́ 's ' ’ İ ß Σ ς 1 12 ½ <|endoftext|> <|ENDOFTEXT|> <| |> 漢 字 한 🙂 _ - ... I \x00 Å ﬁ".split(" ")
SPACES = [" ", "  ", "\n", "\t", "\x1c", "\x85", " ", "　"]


def test_counts_equal_the_library(spark):
    path = os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY)
    draw = random.Random(3)
    texts = ["".join(draw.choices(PIECES + SPACES, k=draw.randint(0, 30))) for _ in range(3000)]
    texts += ["", "a" * 30_001, "".join(draw.choices("abcdefgh", k=30_000)), "word " * 2049, "word " * 2048, None]
    rows = [(i if i else None, t, "x") for i, t in enumerate(texts)] + [(5, texts[5], "x")]
    docs = spark.createDataFrame(rows, "doc_id long, text string, n_tokens string")
    found = {r.doc_id: r for r in count_tokens(docs, path).collect()}
    library = Tokenizer.from_file(path)
    for doc_id, text, _ in rows:
        tokens = len(library.encode(text or "", add_special_tokens=False).ids)
        row = found[doc_id]
        assert (row.n_tokens, row.n_bytes, row.over_limit) == (tokens, len((text or "").encode()), tokens > 2048), repr(text)[:80]
    assert count_tokens(docs, path).count() == len(rows)
    assert count_tokens(docs.limit(0), path).count() == 0
