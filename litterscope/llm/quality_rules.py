"""Quality rules kept as a ledger: every rule is evaluated once, policies are applied to stored failure bits."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from litterscope.llm.common import documents

#: Failure conditions over the measured columns; a rule's place is its bit in ``failures``.
RULES = {
    "too_few_words": "n_words < 50",
    "repeated_passages": "100 * n_repeat_words > 50 * n_words",
    "short_words": "word_chars < 3 * n_words",
    "long_words": "word_chars > 10 * n_words",
    "symbols": "10 * n_symbols > n_words",
    "repeated_lines": "2 * n_dup_lines > n_lines",
    "exclamations": "10 * n_exclamations > 3 * n_words",
}
BASE = ("too_few_words", "repeated_passages")
#: Rules that reject a document, by policy version.
POLICIES = {1: BASE, 2: tuple(RULES)}


def mask(rules: tuple[str, ...]) -> int:
    return sum(1 << place for place, name in enumerate(RULES) if name in rules)


def measure(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """Word, symbol, line and repetition figures of each whole text; null counts as empty.

    A 3-word window counts as repeated by its 64-bit hash.  The hashes are
    sorted within the row, so a text of n words costs n log n and never leaves
    its task.
    """
    body = docs.select(F.col(key), F.coalesce(F.col(text), F.lit("")).alias("_text"))
    split = body.select(
        key,
        F.filter(F.split("_text", r"[\x20\x09-\x0D]+"), lambda w: w != "").alias("_words"),
        F.filter(F.split("_text", "\n"), lambda line: line.rlike(r"[^\x20\x09-\x0D]")).alias("_lines"),
        F.regexp_count("_text", F.lit(r"[#*$%&|<>]")).cast("long").alias("n_symbols"),
        (F.length("_text") - F.length(F.replace("_text", F.lit("!"), F.lit("")))).cast("long").alias("n_exclamations"),
    )
    windows = split.select(
        key,
        "n_symbols",
        "n_exclamations",
        F.size("_words").cast("long").alias("n_words"),
        F.expr("aggregate(_words, 0L, (total, w) -> total + length(w))").alias("word_chars"),
        F.size("_lines").cast("long").alias("n_lines"),
        (F.size("_lines") - F.size(F.array_distinct("_lines"))).cast("long").alias("n_dup_lines"),
        F.expr(
            "sort_array(transform(slice(_words, 1, greatest(size(_words) - 2, 0)), (w, i) -> "
            "struct(xxhash64(w, get(_words, i + 1), get(_words, i + 2)) AS hash, i AS place)))"
        ).alias("_windows"),
    )
    repeated = windows.withColumn(
        "_places",
        F.expr(
            "sort_array(transform(filter(_windows, (x, i) -> coalesce(get(_windows, i - 1).hash = x.hash, false) "
            "OR coalesce(get(_windows, i + 1).hash = x.hash, false)), x -> x.place))"
        ),
    ).drop("_windows")
    covered = F.expr(
        "aggregate(transform(_places, (p, i) -> least(3, coalesce(get(_places, i + 1) - p, 3))), 0L, (a, x) -> a + x)"
    )
    return repeated.withColumn("n_repeat_words", covered).drop("_places")


def ledger(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The measurements of each document and ``failures``, one bit per failed rule."""
    bits = [F.when(F.expr(rule), F.lit(1 << place)).otherwise(F.lit(0)) for place, rule in enumerate(RULES.values())]
    return measure(docs, key, text).withColumn("failures", sum(bits[1:], bits[0]).cast("long"))


def apply_policy(rows: DataFrame, version: int = 2) -> DataFrame:
    """Add ``base_failed`` and ``kept`` from the stored bits, without reading any text."""
    return rows.withColumn("base_failed", F.col("failures").bitwiseAND(mask(BASE)) != 0).withColumn(
        "kept", F.col("failures").bitwiseAND(mask(BASE) | mask(POLICIES[version])) == 0
    )


def ablation(rows: DataFrame, version: int = 2) -> DataFrame:
    """Per rule of a policy: how many documents fail it, and how many would stay without it.

    Documents are first counted by failure bits (at most 2 to the number of rules).
    """
    policy = mask(POLICIES[version])
    counts = rows.groupBy(F.col("failures").bitwiseAND(policy).alias("bits")).agg(F.count("*").alias("n"))
    rules = F.array(*[F.struct(F.lit(name).alias("rule"), F.lit(1 << i).alias("bit")) for i, name in enumerate(RULES) if name in POLICIES[version]])
    each = counts.select("bits", "n", F.inline(rules))
    return each.groupBy("rule").agg(
        F.sum(F.when(F.col("bits").bitwiseAND(F.col("bit")) != 0, F.col("n")).otherwise(0)).alias("failed"),
        F.sum(F.when(F.col("bits") == F.col("bit"), F.col("n")).otherwise(0)).alias("failed_alone"),
    )


def keep_good(docs: DataFrame, key: str = "doc_id", text: str = "text") -> DataFrame:
    """The documents that pass, with their own columns; the rules run in the row, so no text is shuffled.

    Rows leave through a generator, not a filter: the optimizer would push a
    filter below the measurements and evaluate every rule a second time.
    """
    whole = docs.select(F.struct(*docs.columns).alias("_row"), F.col(text).alias("_body"))
    return apply_policy(ledger(whole, "_row", "_body")).select(F.inline(F.when(F.col("kept"), F.array("_row"))))


def document_quality(spark: SparkSession, data_root: str) -> DataFrame:
    """The ledger of all documents under the current policy."""
    return apply_policy(ledger(documents(spark, data_root)))
