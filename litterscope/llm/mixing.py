"""Mix documents to target domain weights when their domains are only known as probabilities."""

from __future__ import annotations

import re
from collections.abc import Iterator, Mapping

import numpy as np
import pandas as pd
from pyspark.ml.classification import LogisticRegression
from pyspark.ml.functions import array_to_vector
from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import documents, stored
from litterscope.llm.toxicity import labelled_sample, learn_lexicon
from litterscope.session import ship_package

WORD = re.compile(r"[\w@$]+")
SYMBOLS = "#*$%&|<>!"
#: Wanted shares of all words, by domain.
TARGETS = {"prose": 0.97, "poor": 0.02, "toxic": 0.01}
#: Labelled documents per domain that the classifier is fitted on, and the share of all words that counts as nothing:
#: the fit ends once no domain can be further than this from its best attainable total.
SAMPLE, ENOUGH = 10_000, 1e-4


class Shape:
    """The number of words of a text, and figures that tell domains apart: symbols, word length, repetition, size and lexicon hits."""

    def __init__(self, terms: frozenset[str]):
        self.terms = terms
        self.seen: set[str] = set()
        self.hits: set[str] = set()

    def __call__(self, text: str | None) -> tuple[int, list[float]]:
        text = text or ""
        raw = text.split()
        n, distinct = max(len(raw), 1), set(raw)
        if len(self.seen) > 400_000:
            self.seen.clear()
            self.hits.clear()
        new = distinct - self.seen
        self.seen |= new
        self.hits.update(w for w in new if not self.terms.isdisjoint(WORD.findall(w.lower())))
        symbols = sum(map(text.count, SYMBOLS))
        return len(raw), [min(symbols / n, 3.0), len(text) / n, len(distinct) / n, np.log1p(len(raw)), min(len(distinct & self.hits), 3.0)]


def with_shape(docs: DataFrame, terms: frozenset[str], key: str, text: str) -> DataFrame:
    def run(batches: Iterator[pd.DataFrame]) -> Iterator[pd.DataFrame]:
        shape = Shape(terms)
        for batch in batches:
            found = [shape(t) for t in batch["text"]]
            yield pd.DataFrame({"key": batch["key"].to_numpy(), "tokens": [n for n, _ in found], "features": [f for _, f in found]})

    schema = f"key {docs.schema[key].dataType.simpleString()}, tokens long, features array<double>"
    return docs.select(F.col(key).alias("key"), F.col(text).alias("text")).mapInPandas(run, schema)


def domain_posteriors(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """``key``, ``tokens`` (words) and ``posterior``, a probability per domain of ``TARGETS`` in that order.

    The classifier is a logistic regression on labelled documents.  A domain
    without labelled documents gets probability 0; without any, all count as prose.
    """
    ship_package(docs.sparkSession)
    names = list(TARGETS)
    domain = F.when(F.col("toxic") == 1, names.index("toxic")).when(F.col("quality") == 0, names.index("poor")).otherwise(names.index("prose"))
    named = labels.select(key, "toxic", "quality").dropna().withColumn("domain", domain.cast("double"))
    known = labelled_sample(docs, named, "domain", SAMPLE, key, text)
    terms = frozenset(learn_lexicon(known, text))
    shaped = stored(with_shape(docs, terms, key, text), "document-shapes")
    sample = stored(with_shape(known, terms, "domain", text), "sample-shapes").coalesce(1)
    sample = stored(sample.select(F.col("key").alias("domain"), array_to_vector("features").alias("features")), "domain-sample")
    found = [r.domain for r in sample.select("domain").distinct().collect()]
    if len(found) < 2:
        sure = int(found[0]) if found else 0
        posterior: Column = F.array(*[F.lit(float(i == sure)) for i in range(len(names))])
    else:
        model = LogisticRegression(labelCol="domain", family="multinomial", regParam=1e-4, maxIter=80).fit(sample)
        weights, bias = model.coefficientMatrix.toArray(), model.interceptVector.toArray()
        margins = [sum((F.get("features", F.lit(j)) * float(w) for j, w in enumerate(row)), F.lit(float(b))) for row, b in zip(weights, bias)]
        margins += [F.lit(-1e9)] * (len(names) - len(margins))
        odds = F.transform(F.array(*margins), lambda m: m - F.greatest(*margins))
        raised = F.transform(odds, F.exp)
        posterior = F.transform(raised, lambda x: x / F.aggregate(raised, F.lit(0.0), lambda a, b: a + b))
    return shaped.select(F.col("key").alias(key), "tokens", posterior.alias("posterior"))


def nearest(points: np.ndarray, weights: np.ndarray) -> np.ndarray:
    """Weights (from 0, with sum 1) of the weighted mean of ``points`` nearest to zero, starting from ``weights``."""
    weights, kept = weights.copy(), np.arange(len(points))
    while True:
        system = np.pad(points[kept] @ points[kept].T, ((1, 0), (1, 0)), constant_values=1.0)
        system[0, 0] = 0.0
        now, best = weights[kept], np.linalg.pinv(system, hermitian=True)[0, 1:]
        if (best > 0).all():
            weights[kept] = best / best.sum()
            return weights
        reach = np.where(best <= 0, now / np.maximum(now - best, 1e-300), np.inf)
        weights[kept] = now + reach.min() * (best - now)
        weights[kept[reach.argmin()]] = 0.0
        kept = np.delete(kept, reach.argmin())


def chosen(slope: np.ndarray) -> Column:
    """1 for documents that lower the distance to the goal, or leave it, when taken more often; else 0."""
    return (sum(F.col("posterior")[k] * F.lit(float(c)) for k, c in enumerate(slope)) <= 0).cast("double")


def fit_rates(posteriors: DataFrame, targets: Mapping[str, float] = TARGETS) -> DataFrame:
    """Add ``rate``, how often to take each document (0 to 1), so that expected words by domain match the targets.

    Least squares, with distances scaled by the domains' overlap.  Each pass
    finds the choice of whole documents that the gradient at the present rates
    favours, and the new rates are the best weighted mean of the choices so
    far.  The gain that the gradient still promises bounds the distance to the
    best attainable totals, so the fit ends at the targets or where no other
    rates come closer, however short the last step was.  The total is what the
    domain with the largest target can supply without repeating a document;
    scarcer domains are then taken whole.
    """
    n, wanted = len(targets), np.array(list(targets.values()))
    p = [F.col("posterior")[k] for k in range(n)]

    def totals(*factors: Column) -> np.ndarray:
        return np.array(posteriors.agg(*[F.coalesce(F.sum(F.col("tokens") * x * p[k]), F.lit(0.0)) for x in factors for k in range(n)]).first())

    overlap = totals(*p).reshape(n, n)
    if not overlap.any():
        return posteriors.withColumn("rate", F.lit(1.0))
    supply = overlap.sum(axis=0)
    goal = np.minimum(wanted / wanted.max() * supply[wanted.argmax()], supply)
    spread, axes = np.linalg.eigh(overlap / goal.sum())
    axes, root = axes[:, spread > 1e-9 * spread.max()], np.sqrt(spread[spread > 1e-9 * spread.max()])
    farthest = np.linalg.norm(axes * root, axis=1).max()
    slopes, weights = np.zeros((1, n)), np.ones(1)
    points = ((supply - goal) / goal.sum() @ axes / root)[None]
    while True:
        here = weights @ points
        slope = axes @ (here / root)
        point = (totals(chosen(slope)) - goal) / goal.sum() @ axes / root
        if farthest * np.sqrt(max(here @ (here - point), 0.0)) <= ENOUGH:
            break
        points, slopes = np.vstack([points, point]), np.vstack([slopes, slope])
        weights = nearest(points, np.append(weights, 0.0))
        points, slopes, weights = points[weights > 0], slopes[weights > 0], weights[weights > 0]
    rate = sum(chosen(slope) * F.lit(float(w)) for slope, w in zip(slopes, weights))
    return posteriors.withColumn("rate", F.least(F.lit(1.0), rate))


def mix(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """One row per document: words, domain probabilities, rate, and whether it is taken.

    The choice follows a hash of the key, so it is the same on every run.  Null
    and empty texts have no words and are judged by their other figures.
    """
    rated = fit_rates(stored(domain_posteriors(docs, labels, key, text), "domain-posteriors"))
    draw = F.pmod(F.xxhash64(F.lit(29), F.col(key)), F.lit(1 << 30)) / F.lit(float(1 << 30))
    return rated.select(
        key, "tokens", *[F.col("posterior")[k].alias(f"p_{name}") for k, name in enumerate(TARGETS)], "rate", (draw < F.col("rate")).alias("taken")
    )


def take_mix(docs: DataFrame, labels: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that the mix takes, with their own columns.

    Documents without a key have no rate of their own and all stay; rows that
    repeat a key are taken or left together.
    """
    taken = docs.join(mix(docs, labels, key, text).where("taken").select(key), key, "left_semi").select(*docs.columns)
    return taken.unionByName(docs.where(F.col(key).isNull()))


def document_mix(spark: SparkSession, data_root: str) -> DataFrame:
    """The mix of all documents."""
    return mix(documents(spark, data_root), spark.read.parquet(f"{data_root}/labels.parquet"))
