"""URL filtering: pattern rules are found by their rarest literal token, and only those run their regular expression."""

from __future__ import annotations

import re
from collections.abc import Iterable
from typing import NamedTuple

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F


class Rule(NamedTuple):
    """``pattern`` is searched in host and path; every match contains all ``tokens``.

    A token is a whole word between dots, slashes and hyphens, or ``*`` with four letters from anywhere in the host.
    """

    name: str
    verdict: str
    pattern: str
    tokens: tuple[str, ...]
    tier: int


def site_rule(place: str, verdict: str) -> Rule:
    """A rule for a host with all its subdomains and the paths that start as ``place`` does after its first slash."""
    host, slash, path = place.partition("/")
    whole = [*host.split("."), *path.split("/")[:-1]]
    return Rule(place, verdict, rf"^([^/]*\.)?{re.escape(host)}{slash}{re.escape(path)}", tuple(t for t in whole if t), 1)


def pattern_rule(pattern: str, verdict: str, *tokens: str) -> Rule:
    """A general rule; site rules go before it."""
    return Rule(pattern, verdict, pattern, tokens, 0)


SITES = (
    site_rule("com/", "allow"),
    site_rule("example.com/en/", "block"),
    site_rule("www.example.com/en/", "allow"),
    site_rule("net/es/", "block"),
    site_rule("net/fr/", "block"),
)
#: Addresses of advertising and tracking hosts or folders.
PATTERNS = tuple(pattern_rule(rf"(^|[./-]){word}[./-]", "block", word) for word in ("ads", "adserver", "track", "tracker", "banner", "doubleclick"))
#: Hosts of unwanted kinds: words that stand alone in a host's name, and stems that may also be part of a longer word.
#: What follows a word or stem in harmless names is excluded.
UNWANTED_HOSTS = {
    "adult": (
        ("adult(?!-?(ed|learn|litera|care|social|health))", "sex", "sexe", "sexo", "sexy", "xxx", "nude", "nudes", "escort", "escorts", "milf", "erotic", "erotik"),
        ("porn(?!ic)", "hentai", "xvideo", "camgirl", "sexcam", "sexchat", "sexshop", "livesex", "freesex"),
    ),
    "gambling": (
        ("bet", "bets", "betting", "slots", "bingo", "roulette", "lotto", "apuestas", "sportwetten"),
        ("casino", "poker", "jackpot", "gambling", "blackjack", "sportsbook", "sportsbet", "bookmaker", "onlinebet", "slotmachine"),
    ),
    "pharmacy": (
        ("cialis", "pills", "meds", "xanax", "(online|cheap|discount|canadian)-pharmacy"),
        ("viagra", "levitra", "tramadol", "sildenafil", "onlinepharmacy", "cheappharmacy", "canadianpharmacy", "cheapmeds", "cheappills", "dietpills"),
    ),
    "spam": (
        ("spam(?!-?(filter|report|block|assassin))", "replica-watches", "get-rich", "free-money", "easy-money", "link-farm", "payday-loans?"),
        ("linkfarm", "backlink", "paydayloan", "freemoney", "easymoney", "getrich", "replicawatch", "spammer"),
    ),
}


def host_rules(words: Iterable[str], stems: Iterable[str]) -> list[Rule]:
    """Rules that block hosts with one of the words or stems in their name."""
    tokens = [re.search(r"[a-z]+", re.sub(r"^\(.*?\)-", "", word))[0] for word in words]
    alone = [pattern_rule(rf"^([^/]*[.-])?{word}([.:/-]|$)", "block", token) for word, token in zip(words, tokens)]
    return alone + [pattern_rule(rf"^[^/]*{stem}", "block", f"*{stem[:4]}") for stem in stems]


HOSTS = tuple(rule for words, stems in UNWANTED_HOSTS.values() for rule in host_rules(words, stems))
TOKEN_BREAK = r"[.:/-]+"


def judge_urls(pages: DataFrame, rules: Iterable[Rule] = SITES + PATTERNS + HOSTS, key: str = "page_id", url: str = "url") -> DataFrame:
    """Host, path, winning site rule and verdict of each url.

    The longest matching site rule wins, then the longest general pattern; a
    url that none matches is allowed.  A null url or one without ``://`` has an
    empty host and path.  Each distinct url is judged once, so repeated urls cost nothing more.
    """
    rules = list(rules)
    after = F.regexp_extract(F.coalesce(F.col(url), F.lit("")), r"(?s)^.*?://([^?#]*)", 1)
    host = F.translate(F.regexp_extract(after, r"^[^/]*", 0), "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")
    parsed = pages.select(F.col(key), host.alias("host"), F.regexp_extract(after, r"(?s)/.*$", 0).alias("path"))
    places = parsed.select(F.concat("host", "path").alias("place")).distinct()
    name = F.substring_index("place", "/", 1)
    starts = F.sequence(F.lit(1), F.greatest(F.length(name) - 3, F.lit(1)))
    parts = F.transform(starts, lambda at: F.concat(F.lit("*"), F.substring(name, at, F.lit(4))))
    wanted = sorted({t for r in rules for t in r.tokens})
    found = F.filter(F.array_distinct(F.concat(F.split("place", TOKEN_BREAK), parts)), lambda token: token.isin(wanted))
    tokens = places.select("place", F.explode(found).alias("token"))
    counts = {r.token: r.n for r in tokens.groupBy("token").agg(F.count("*").alias("n")).collect()}
    index = pages.sparkSession.createDataFrame(
        [(min(r.tokens, key=lambda t: (counts.get(t, 0), t)), *r[:3], r.tier) for r in rules],
        "token string, name string, verdict string, pattern string, tier int",
    )
    hits = tokens.join(index, "token").where(F.expr("place RLIKE pattern"))
    best = hits.groupBy("place").agg(F.max(F.struct("tier", F.length("name").alias("length"), "name", "verdict")).alias("best"))
    return (
        parsed.withColumn("place", F.concat("host", "path"))
        .join(best, "place", "left")
        .select(
            key,
            "host",
            "path",
            F.when(F.col("best.tier") == 1, F.col("best.name")).alias("rule"),
            F.coalesce("best.verdict", F.lit("allow")).alias("verdict"),
            F.when(F.col("best.tier") == 0, F.col("best.name")).alias("pattern"),
        )
    )


def page_verdicts(spark: SparkSession, data_root: str) -> DataFrame:
    """The verdict on every page's url."""
    return judge_urls(spark.read.parquet(f"{data_root}/pages.parquet"))
