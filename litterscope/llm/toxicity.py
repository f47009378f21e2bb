"""Toxicity scores: misspelled lexicon terms by Levenshtein automata, weighed by whether they are quoted."""

from __future__ import annotations

import math
import re
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import bounded_sample, documents, stored
from litterscope.session import ship_package

WORD = re.compile(r"[\w@$]+")
#: Digits and signs that stand in for letters.
LOOKALIKES = str.maketrans("013457@$", "oieastas")
#: Words around a hit that are looked at, and words that report what somebody else said.
WINDOW = 6
REPORTING = frozenset("said says wrote called word term quote quoted insult sagte schrieb nannte wort dit écrit appelé mot dijo escribió llamó palabra".split())
#: Quotation marks; an apostrophe between two letters is none.
QUOTES = re.compile(r"(?<!\w)[\"“”„«»‘’]|[\"“”„«»‘’](?!\w)")
#: A quoted or reported term counts so much; so does a term at edit distance 0, 1, 2.
QUOTED_SHARE = 0.25
CLOSENESS = (1.0, 0.8, 0.6)
#: Labelled documents per label that the lexicon is learned from, and occurrences with different neighbours a term needs.
SAMPLE, LEAST_CONTEXTS = 20_000, 3
#: Expected number of words that pass for terms by chance.
CHANCE = 0.05


def allowed_edits(term: str) -> int:
    return 0 if len(term) < 5 else 1 if len(term) < 9 else 2


class LexiconAutomaton:
    """All lexicon terms within their allowed edits of a word, found in one pass over its letters.

    A state holds, for each live node of the lexicon's trie, the edits spent to
    reach it: the product of the trie with the terms' Levenshtein automata.
    States are built on first use and remembered, so most words cost a few lookups.
    """

    def __init__(self, terms: list[str]):
        self.children: list[dict[str, int]] = [{}]
        self.term: list[str | None] = [None]
        self.budget = [0]
        for term in terms:
            node = 0
            for letter in term:
                self.budget[node] = max(self.budget[node], allowed_edits(term))
                if letter not in self.children[node]:
                    self.children[node][letter] = len(self.children)
                    self.children.append({})
                    self.term.append(None)
                    self.budget.append(0)
                node = self.children[node][letter]
            self.budget[node] = max(self.budget[node], allowed_edits(term))
            self.term[node] = term
        self.letters = {letter for edges in self.children for letter in edges}
        self._forget()

    def _forget(self) -> None:
        self.states: list[dict[int, int]] = []
        self.steps: list[dict[str, int]] = []
        self.numbers: dict[frozenset, int] = {}
        self._number(self._close({0: 0}))

    def _close(self, costs: dict[int, int]) -> dict[int, int]:
        """Add the nodes reached by leaving out letters of a term."""
        todo = list(costs)
        while todo:
            node = todo.pop()
            for child in self.children[node].values():
                if costs[node] + 1 <= self.budget[child] and costs[node] + 1 < costs.get(child, 9):
                    costs[child] = costs[node] + 1
                    todo.append(child)
        return costs

    def _number(self, costs: dict[int, int]) -> int:
        name = frozenset(costs.items())
        if name not in self.numbers:
            self.numbers[name] = len(self.states)
            self.states.append(costs)
            self.steps.append({})
        return self.numbers[name]

    def _step(self, state: int, letter: str) -> int:
        costs: dict[int, int] = {}
        for node, cost in self.states[state].items():
            if cost + 1 <= self.budget[node]:
                costs[node] = min(cost + 1, costs.get(node, 9))  # an extra letter
            for edge, child in self.children[node].items():
                spent = cost + (edge != letter)
                if spent <= self.budget[child] and spent < costs.get(child, 9):
                    costs[child] = spent
        after = self._number(self._close(costs)) if costs else -1
        self.steps[state][letter] = after
        return after

    def match(self, word: str) -> tuple[str, int] | None:
        """The nearest term and its edit distance, if within the allowed edits; ties go to the first by name."""
        if len(self.states) > 50_000:
            self._forget()
        state = 0
        for letter in word:
            letter = letter if letter in self.letters else "\0"
            after = self.steps[state].get(letter)
            state = self._step(state, letter) if after is None else after
            if state < 0:
                return None
        ends = [(cost, self.term[n]) for n, cost in self.states[state].items() if self.term[n] and cost <= allowed_edits(self.term[n])]
        return min(ends)[::-1] if ends else None


def count_words(texts: DataFrame, own: frozenset[str] | None = None) -> DataFrame:
    """``word, n``: how often each lower-cased word occurs, counted within each batch before the shuffle.

    With ``own``, only those words count, and only where they are neither quoted nor reported.
    """

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        for batch in batches:
            chunks: Counter[str] = Counter()
            counts: Counter[str] = Counter()
            for text in batch["text"]:
                if own is None:
                    chunks.update((text or "").split())
                elif not own.isdisjoint(WORD.findall(text := (text or "").lower())):
                    words = list(WORD.finditer(text))
                    counts.update(w[0] for at, w in enumerate(words) if w[0] in own and not is_quoted(text, words, at))
            for chunk, n in chunks.items():
                for word in WORD.findall(chunk.lower()):
                    counts[word] += n
            if counts:
                yield pd.DataFrame({"word": list(counts), "n": list(counts.values())})

    return texts.mapInPandas(run, "word string, n long").groupBy("word").agg(F.sum("n").alias("n"))


def labelled_sample(docs: DataFrame, labels: DataFrame, group: str, most: int, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Texts of about ``most`` labelled documents of each value of ``group``, stored with all columns of ``labels``.

    The labels are sampled before any text is read, so only their bounded
    number of keys travels and the documents stay where they are.
    """
    chosen = stored(bounded_sample(labels.where(F.col(group).isNotNull()), key, group, most), "labelled-keys")
    return stored(docs.select(key, text).join(F.broadcast(chosen), key), "labelled-sample")


def learn_lexicon(labelled: DataFrame, text: str = "text", label: str = "toxic") -> dict[str, float]:
    """Terms and how likely a document with one is toxic, from a bounded sample of labelled documents.

    A term must occur between ``LEAST_CONTEXTS`` different pairs of neighbours
    in toxic documents, so a passage copied into many of them teaches nothing,
    and more often than a word of its frequency would by chance.  Harmless
    documents speak against a term only where they use it themselves, not
    where they quote or report it.
    """
    rows = labelled.where(F.col(label).isin(0, 1)).select(label, text)
    words = F.concat(F.array(F.lit("")), F.regexp_extract_all(F.lower(F.col(text)), F.lit(r"([\p{L}\p{N}_@$]+)")), F.array(F.lit("")))
    spread = rows.where(F.col(label) == 1).select(words.alias("w")).select(
        F.inline(F.expr("transform(slice(w, 2, size(w) - 2), (x, i) -> struct(x AS word, xxhash64(w[i], w[i + 2]) AS context))"))
    )
    frequent = spread.groupBy("word").agg(F.approx_count_distinct("context").alias("contexts"), F.count("*").alias("toxic"))
    sizes = {r[label]: r["count"] for r in rows.groupBy(label).count().collect()}
    if not sizes.get(1):
        return {}
    share = sizes[1] / sum(sizes.values())
    least = max(LEAST_CONTEXTS, math.log(CHANCE / 1e5) / math.log(min(share, 0.9)))
    clean = rows.where(F.col(label) == 0).select(F.col(text).alias("text"))
    harmless = count_words(clean).withColumnRenamed("n", "clean")
    candidates = frequent.where((F.col("contexts") >= least) & (F.length("word") > 2)).join(harmless, "word", "left")
    found = {r.word: r.toxic for r in candidates.where(F.col("toxic") > F.coalesce("clean", F.lit(0))).collect()}
    own = {r.word: r.n for r in count_words(clean, frozenset(found)).collect()}
    return {word: (n + 0.5) / (n + own.get(word, 0) + 1) for word, n in found.items() if n > 20 * own.get(word, 0)}


def _opens(text: str, at: int) -> bool:
    """Whether the quotation mark at a place opens a quotation."""
    before, after = text[at - 1 : at] if at else "", text[at + 1 : at + 2]
    if not before.strip() and not after.strip():
        return text[at] == "«"
    return not before.strip() or before in "([{-–—"


def is_quoted(text: str, words: list[re.Match], at: int) -> bool:
    """Whether a word stands between an opening and a closing mark, or near a reporting word, in its context window."""
    near = words[max(0, at - WINDOW) : at + WINDOW + 1]
    start, end = words[at].span()
    before = [m.start() for m in QUOTES.finditer(text, max(0, near[0].start() - 1), start)]
    after = QUOTES.search(text, end, near[-1].end() + 2)
    if before and after and _opens(text, before[-1]) and not _opens(text, after.start()):
        return True
    return any(word[0] in REPORTING for word in near if word is not words[at])


def chance_neighbours(harmless: dict[str, tuple[str, int]]) -> dict[str, float]:
    """By term, the chance that an unknown word near it is harmless.

    As many new harmless neighbours are to be expected as occur only once in the clean sample, against one misspelling.
    """
    once = Counter(term for term, n in harmless.values() if n == 1)
    return {term: n / (n + 1) for term, n in once.items()}


def scorer(lexicon: dict[str, float], harmless: dict[str, tuple[str, int]], prior: float):
    """A function from a text to its score and its numbers of direct and of quoted hits.

    Known harmless words never count; other inexact hits count less, the likelier new harmless neighbours of their term are.
    """
    automaton, doubt = LexiconAutomaton(sorted(lexicon)), chance_neighbours(harmless)
    known: dict[str, tuple[str, int] | None] = {}

    def hit(word: str) -> tuple[str, int] | None:
        if word not in known:
            known[word] = None if word in harmless else automaton.match(word) or automaton.match(word.translate(LOOKALIKES))
        return known[word]

    def score(text: str | None) -> tuple[float, int, int]:
        text = (text or "").lower()
        if len(known) > 500_000:
            known.clear()
        if not any([hit(w) for w in set(WORD.findall(text))]):
            return prior, 0, 0
        clean, direct, quoted = math.log(1 - prior), 0, 0
        words = list(WORD.finditer(text))
        for at, found in enumerate(words):
            if match := hit(found[0]):
                term, edits = match
                inside = is_quoted(text, words, at)
                direct, quoted = direct + (not inside), quoted + inside
                trust = CLOSENESS[edits] * (1 - doubt.get(term, 0.0) if edits else 1.0)
                clean += math.log(1 - lexicon[term] * trust * (QUOTED_SHARE if inside else 1.0))
        return 1 - math.exp(clean), direct, quoted

    return score


def harmless_neighbours(clean: DataFrame, lexicon: dict[str, float], text: str = "text") -> dict[str, tuple[str, int]]:
    """Words of a bounded clean sample that lie near a term by chance, with that term and how often they occur."""

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        automaton = LexiconAutomaton(sorted(lexicon))
        for batch in batches:
            found = [(w, match[0], n) for w, n in zip(batch["word"], batch["n"]) if w not in lexicon and (match := automaton.match(w))]
            if found:
                yield pd.DataFrame(found, columns=["word", "term", "n"])

    near = count_words(clean.select(F.col(text).alias("text"))).mapInPandas(run, "word string, term string, n long")
    return {r.word: (r.term, r.n) for r in near.collect()}


def score_toxicity(docs: DataFrame, labelled: DataFrame, key: str = "doc_id", text: str = "text", label: str = "toxic") -> DataFrame:
    """One row per document: ``score`` from 0 to 1, ``predicted``, and its direct and quoted hits.

    ``labelled`` is a bounded sample of texts with a 0/1 ``label``, such as
    ``labelled_sample`` takes; other labels are ignored.  Null and empty texts
    get the score of a text without hits, as all texts do when none is labelled
    toxic.  Repeated rows are scored one by one, and an empty table gives an
    empty result.
    """
    ship_package(docs.sparkSession)
    lexicon = learn_lexicon(labelled, text, label)
    harmless = harmless_neighbours(labelled.where(F.col(label) == 0), lexicon, text)
    schema = f"key {docs.schema[key].dataType.simpleString()}, score double, direct_hits long, quoted_hits long"

    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        score = scorer(lexicon, harmless, prior=0.01)
        for batch in batches:
            rows = pd.DataFrame([score(t) for t in batch["text"]], columns=["score", "direct_hits", "quoted_hits"])
            rows.insert(0, "key", batch["key"].to_numpy())
            yield rows

    scored = docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(run, schema)
    return scored.select(F.col("key").alias(key), "score", (F.col("score") >= 0.5).cast("int").alias("predicted"), "direct_hits", "quoted_hits")


def document_toxicity(spark: SparkSession, data_root: str) -> DataFrame:
    """Scores of all documents; a fifth of them, chosen by a checksum of the id, never teaches the lexicon."""
    docs, held_out = documents(spark, data_root), F.crc32(F.col("doc_id").cast("string")) % 5 == 0
    labels = spark.read.parquet(f"{data_root}/labels.parquet").where(~held_out & F.col("toxic").isin(0, 1)).select("doc_id", "toxic")
    return score_toxicity(docs, labelled_sample(docs, labels, "toxic", SAMPLE)).withColumn("held_out", held_out)
