"""Token counts by byte-pair merging, without producing token ids."""

from __future__ import annotations

import json
import os
import re
from collections.abc import Iterator
from functools import lru_cache
from heapq import heapify, heappop, heappush

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import documents
from litterscope.session import ship_package

VOCABULARY, LIMIT = "word_bpe_49k.json", 2048
#: Letters of words that a worker remembers before it starts afresh.
REMEMBERED = 10_000_000
#: Bits for a symbol's id, and for a place in a word.
SYMBOL, PLACE = 20, 32
#: Characters that every version of the library splits alike and leaves composed.
LATIN = re.compile("[\0-\u024f]*")
#: The letters that stand for bytes 0 to 255: printable Latin-1 for itself, the rest from U+0100 on.
PRINTABLE = {*range(33, 127), *range(161, 173), *range(174, 256)}
BYTE_LETTERS = "".join(chr(b if b in PRINTABLE else 256 + sum(o not in PRINTABLE for o in range(b))) for b in range(256))


def merged_length(symbols: list[int], merges: dict[int, int]) -> int:
    """How many symbols remain once no adjacent pair can be merged.

    ``merges`` maps ``left << SYMBOL | right`` to ``rank << SYMBOL | merged``.
    A heap gives the pair with the lowest rank, the leftmost one first.  Merged
    symbols leave a linked list, so each merge costs the logarithm of the
    word's length.
    """
    size = left = len(symbols)
    waiting = []
    for at in range(size - 1):
        if merge := merges.get(symbols[at] << SYMBOL | symbols[at + 1]):
            waiting.append(merge << PLACE | at)
    if not waiting:
        return size
    heapify(waiting)
    before, after = list(range(-1, size - 1)), list(range(1, size + 1))
    while waiting:
        lowest = heappop(waiting)
        at, merge = lowest & (1 << PLACE) - 1, lowest >> PLACE
        gone = after[at]
        if gone >= size or merges.get(symbols[at] << SYMBOL | symbols[gone]) != merge:
            continue  # one of the two was merged with another neighbour meanwhile
        left -= 1
        merged = symbols[at] = merge & (1 << SYMBOL) - 1
        first, last = before[at], after[gone]
        after[at], after[gone] = last, size
        if last < size:
            before[last] = at
            if merge := merges.get(merged << SYMBOL | symbols[last]):
                heappush(waiting, merge << PLACE | at)
        if first >= 0 and (merge := merges.get(symbols[first] << SYMBOL | merged)):
            heappush(waiting, merge << PLACE | first)
    return left


class TokenCounter:
    """Counts the tokens of texts for a BPE file of the ``tokenizers`` library whose words end at spaces.

    Texts in Latin letters are split by the file's own pattern here, and each
    new word is merged once.  Chunks between spaces that hold other characters
    are split by the library, which knows every script's rules.
    """

    def __init__(self, path: str):
        import regex
        from tokenizers import Tokenizer

        tokenizer = Tokenizer.from_file(path)
        with open(path, encoding="utf-8") as file:
            stated = json.load(file)
        ids, ending = stated["model"]["vocab"], stated["model"].get("end_of_word_suffix") or ""
        self.merges = {ids[a] << SYMBOL | ids[b]: rank << SYMBOL | ids[a + b] for rank, (a, b) in enumerate(stated["model"]["merges"], 1)}
        self.inner = [ids[letter] for letter in BYTE_LETTERS]
        self.last = [ids[letter + ending] for letter in BYTE_LETTERS]
        self.normalize, self.split = tokenizer.normalizer.normalize_str, tokenizer.pre_tokenizer.pre_tokenize_str
        pattern = next(s["pattern"]["Regex"] for s in stated["pre_tokenizer"]["pretokenizers"] if s["type"] == "Split")
        self.latin_words = regex.compile(pattern).findall
        self.special = re.compile("|".join(re.escape(t.content) for t in tokenizer.get_added_tokens_decoder().values()) or r"(?!)")
        self.words: dict[str, int] = {}
        self.letters = 0

    def _latin(self, text: str) -> int:
        words, known = self.latin_words(text.lower()), self.words
        for word in set(words).difference(known):
            symbols = [self.inner[b] for b in word.encode()]
            symbols[-1] = self.last[word.encode()[-1]]
            known[word] = merged_length(symbols, self.merges)
            self.letters += len(word)
        return sum(map(known.__getitem__, words))

    def _other(self, chunk: str) -> int:
        total = 0
        for letters, _ in self.split(self.normalize(chunk)):
            symbols = [self.inner[BYTE_LETTERS.index(letter)] for letter in letters]
            symbols[-1] = self.last[BYTE_LETTERS.index(letters[-1])]
            total += merged_length(symbols, self.merges)
        return total

    def __call__(self, text: str) -> int:
        if self.letters > REMEMBERED:
            self.words.clear()
            self.letters = 0
        parts = self.special.split(text)
        total = len(parts) - 1
        for part in parts:
            if not LATIN.fullmatch(part):
                chunks = part.split(" ")
                other = [chunk for chunk in chunks if not LATIN.fullmatch(chunk)]
                total += sum(map(self._other, other))
                part = " ".join([chunk for chunk in chunks if LATIN.fullmatch(chunk)])
            total += self._latin(part)
        return total


@lru_cache(maxsize=1)
def token_counter(path: str) -> TokenCounter:
    """One counter per worker process, so later tasks know the words of earlier ones."""
    return TokenCounter(path)


def count_tokens(docs: DataFrame, vocabulary: str, limit: int = LIMIT, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: ``n_bytes`` in UTF-8, ``n_tokens``, and whether they exceed ``limit``.

    ``vocabulary`` is the path of a BPE file on every worker.  Begin and end
    tokens are not added; special strings inside a text count as one token
    each.  Null and empty texts have no bytes and no tokens, repeated rows give
    repeated results, and an empty table gives an empty one.  Columns other
    than ``key`` and ``text`` are not read.
    """
    ship_package(docs.sparkSession)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        count = token_counter(vocabulary)
        for batch in batches:
            yield batch[["key", "n_bytes"]].assign(n_tokens=[count(t) for t in batch["text"]])

    body = F.coalesce(F.col(text), F.lit(""))
    narrow = docs.select(F.col(key).alias("key"), F.octet_length(body).cast("long").alias("n_bytes"), body.alias("text"))
    counted = narrow.mapInPandas(run, f"key {docs.schema[key].dataType.simpleString()}, n_bytes long, n_tokens long")
    return counted.select(F.col("key").alias(key), "n_bytes", "n_tokens", (F.col("n_tokens") > limit).alias("over_limit"))


def document_token_counts(spark: SparkSession, data_root: str) -> DataFrame:
    """Token counts of all documents."""
    return count_tokens(documents(spark, data_root), os.path.join(os.environ["TOKENIZER_DIR"], VOCABULARY))
