"""Language identification by unigram pieces, summed over all segmentations of each word."""

from __future__ import annotations

import os
from collections.abc import Iterator

import numpy as np
import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import bounded_sample, documents
from litterscope.session import ship_package

VOCABULARY = "piece_bpe_32k.model"
#: Labelled documents per language that the probabilities are learned from, and passes of expectation-maximisation.
SAMPLE, PASSES = 400, 3
#: Longer words are handled in parts of so many letters.
PART = 40
#: Log-probability of a letter that no piece covers, and each piece's share that never falls to zero.
UNKNOWN, FLOOR = -14.0, 1e-7
WORD_MARK = "▁"


def vocabulary(folder: str) -> list[str]:
    """The pieces that hold letters, from the public vocabulary file."""
    import sentencepiece

    model = sentencepiece.SentencePieceProcessor(model_file=os.path.join(folder, VOCABULARY))
    pieces = (model.id_to_piece(i) for i in range(model.get_piece_size()))
    return sorted({p.lower() for p in pieces if all(c.isalpha() or c == WORD_MARK for c in p)})


def words_of(text: pd.Series) -> pd.Series:
    """Runs of letters.  Signs such as ½ are word characters to a pattern, but no letters, and are left out."""

    def letters(words: list[str]) -> list[str]:
        if not words or "".join(words).isalpha():
            return words
        return [run for word in words for run in "".join(c if c.isalpha() else " " for c in word).split()]

    return text.str.lower().str.findall(r"[^\W\d_]+").map(letters)


class Lattice:
    """The pieces that can stand at each place of a batch of words, as rows of a matrix of letters."""

    def __init__(self, pieces: list[str]):
        letters = sorted({c for p in pieces for c in p})
        self.codes = np.zeros(0x110000, np.int64)
        self.codes[[ord(c) for c in letters]] = np.arange(1, len(letters) + 1)
        self.base = len(letters) + 2
        endings = {p[at:]: -1 for p in pieces for at in range(len(p))} | {p: i for i, p in enumerate(pieces)}
        names = np.array([self._name([self.codes[ord(c)] for c in e]) for e in endings], np.uint64)
        self.powers = [np.uint64(pow(self.base, i, 1 << 64)) for i in range(max(map(len, pieces)))]
        order = np.argsort(names)
        self.names, self.piece = names[order], np.array(list(endings.values()))[order]

    def _name(self, codes) -> int:
        name = 0
        for code in codes:
            name = (name * self.base + int(code)) & 0xFFFFFFFFFFFFFFFF
        return name

    def edges(self, words: list[str]) -> Iterator[tuple[int, int, np.ndarray, np.ndarray]]:
        """(end, length, rows, pieces) for all words at once, ends in rising order; words must have equal length."""
        matrix = self.codes[np.frombuffer("".join([WORD_MARK + w for w in words]).encode("utf-32-le"), "<u4")].astype(np.uint64)
        matrix = matrix.reshape(len(words), -1)
        for end in range(1, matrix.shape[1] + 1):
            rows, name = np.arange(len(words)), np.zeros(len(words), np.uint64)
            for length in range(1, min(len(self.powers), end) + 1):
                # Only words whose last letters end some piece are looked at further.
                name = name + matrix[rows, end - length] * self.powers[length - 1]
                at = np.searchsorted(self.names, name)
                at[at == len(self.names)] = 0
                alive = self.names[at] == name
                rows, name, pieces = rows[alive], name[alive], self.piece[at[alive]]
                if not len(rows):
                    break
                if (whole := pieces >= 0).any():
                    yield end, length, rows[whole], pieces[whole]

    def forward(self, words: list[str], chances: np.ndarray) -> np.ndarray:
        """Log-probability of each word in each language (columns of ``chances``), summed over segmentations."""
        result = np.empty((len(words), chances.shape[1]))
        sizes = np.array([len(w) for w in words])
        for size in np.unique(sizes):
            rows = np.flatnonzero(sizes == size)
            result[rows] = np.log(self.sums([words[i] for i in rows], int(size), chances)[-1]) + self.scale * (size + 1)
        return result

    #: Sums are kept in range by a factor per letter.
    scale = -2.5

    def sums(self, words: list[str], size: int, chances: np.ndarray) -> np.ndarray:
        total = np.zeros((size + 2, len(words), chances.shape[1]))
        total[0] = 1
        lost = np.exp(UNKNOWN - self.scale)
        done = 0
        for end, length, rows, pieces in self.edges(words):
            while done < end:
                done += 1
                total[done] = total[done - 1] * lost
            total[end, rows] += total[end - length, rows] * chances[pieces] * np.exp(-self.scale * length)
        while done < size + 1:
            done += 1
            total[done] = total[done - 1] * lost
        return np.maximum(total, 1e-290)


def learn_pieces(pieces: list[str], words: list[str], counts: np.ndarray) -> np.ndarray:
    """Piece probabilities of one language by expectation-maximisation over all segmentations of its counted words."""
    lattice, chances = Lattice(pieces), np.full((len(pieces), 1), 1 / len(pieces))
    sizes = np.array([len(w) for w in words])
    for _ in range(PASSES):
        expected = np.full(len(pieces), FLOOR * counts.sum())
        for size in np.unique(sizes):
            chosen = np.flatnonzero(sizes == size)
            own = [words[i] for i in chosen]
            ahead = lattice.sums(own, int(size), chances)[:, :, 0]
            behind = np.zeros_like(ahead)
            behind[-1] = 1
            edges = list(lattice.edges(own))
            lost, at = np.exp(UNKNOWN - lattice.scale), int(size) + 1
            for end, length, rows, found in reversed(edges):
                while at > end:
                    behind[at - 1] += behind[at] * lost
                    at -= 1
                weight = chances[found, 0] * np.exp(-lattice.scale * length)
                flow = behind[end, rows] * weight
                behind[end - length, rows] += flow
                np.add.at(expected, found, counts[chosen[rows]] * ahead[end - length, rows] * flow / ahead[-1, rows])
        chances = (expected / expected.sum())[:, None]
    return chances[:, 0]


def train(labelled: DataFrame, pieces: list[str], key: str, text: str, lang: str) -> tuple[list[str], np.ndarray]:
    """Piece probabilities per language, each language's bounded sample in one task."""
    sample = bounded_sample(labelled.where(F.col(lang).isNotNull() & F.col(text).isNotNull()), key, lang, SAMPLE)
    words = F.explode(F.regexp_extract_all(F.lower(F.col(text)), F.lit(rf"(\p{{L}}{{1,{PART}}})"))).alias("word")
    counted = sample.select(F.col(lang).alias("lang"), words).groupBy("lang", "word").agg(F.count("*").alias("n"))

    def run(rows: pd.DataFrame) -> pd.DataFrame:
        chances = learn_pieces(pieces, list(rows["word"]), rows["n"].to_numpy(float))
        return pd.DataFrame({"lang": [rows["lang"].iloc[0]], "chances": [chances]})

    learned = sorted(counted.groupBy("lang").applyInPandas(run, "lang string, chances array<double>").collect())
    return [r.lang for r in learned], np.array([r.chances for r in learned]).T


def identify_languages(
    docs: DataFrame, labelled: DataFrame, tokenizer_dir: str | None = None, key: str = "doc_id", text: str = "text", lang: str = "lang"
) -> DataFrame:
    """One row per document with ``lang_pred`` and ``score``, the probability of that language.

    The score compares mean log-probabilities per letter, so it doesn't
    saturate on long texts.  ``und`` with score 0 where the text is null or has
    no letter, or where nothing could be learned.  Repeated rows are judged one
    by one, and an empty table gives an empty result.
    """
    ship_package(docs.sparkSession)
    pieces = vocabulary(tokenizer_dir or os.environ["TOKENIZER_DIR"])
    names, chances = train(labelled, pieces, key, text, lang)
    model = docs.sparkSession.sparkContext.broadcast(chances)

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        lattice, known = Lattice(pieces), {}
        for batch in batches:
            for at in range(0, len(batch), 1000):
                part = batch.iloc[at : at + 1000]
                texts = words_of(part["text"].fillna(""))
                if len(known) > 400_000:
                    known.clear()
                new = list({w for words in texts for w in words}.difference(known))
                if new and names:
                    cuts = [[w[i : i + PART] for i in range(0, len(w), PART)] for w in new]
                    parts = list({c for cut in cuts for c in cut})
                    value = dict(zip(parts, lattice.forward(parts, model.value)))
                    known.update((w, value[cut[0]] if len(cut) == 1 else sum(value[c] for c in cut)) for w, cut in zip(new, cuts))
                rows = []
                for words in texts:
                    if not words or not names:
                        rows.append(("und", 0.0))
                        continue
                    total = np.array([known[w] for w in words]).sum(axis=0) / sum(map(len, words))
                    share = np.exp(20 * (total - total.max()))
                    rows.append((names[int(share.argmax())], float(share.max() / share.sum())))
                yield pd.DataFrame({"key": part["key"].to_numpy(), "lang_pred": [r[0] for r in rows], "score": [r[1] for r in rows]})

    schema = f"key {docs.schema[key].dataType.simpleString()}, lang_pred string, score double"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(run, schema).withColumnRenamed("key", key)


def document_languages(spark: SparkSession, data_root: str) -> DataFrame:
    """The language of all documents; a quarter of them, chosen by a checksum of the id, never teaches the model."""
    docs, held_out = documents(spark, data_root), F.crc32(F.col("doc_id").cast("string")) % 4 == 2
    return identify_languages(docs, docs.where(~held_out).select("doc_id", "text", "lang")).withColumn("held_out", held_out)
