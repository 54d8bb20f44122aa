"""Allow and block rules for addresses, found through their rarest literal token.

Trying every rule on every address is hopeless with long rule lists. But a rule can only fit
an address that holds all of the rule's literal tokens, so each rule is filed under the one
that is rarest among the addresses. The tokens of an address then fetch few candidate rules,
and only on those the regular expressions run.
"""

from __future__ import annotations

import re

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

from keyflow.llm.storage import stored
from keyflow.session import read_table

# Verdict, host and path of rules for parts of sites; the longest that fits decides.
SITE_RULES = [
    ("allow", "org", "/"),
    ("block", "example.org", "/es/"),
    ("block", "example.org", "/en/1"),
    ("allow", "com", "/fr/"),
    ("block", "com", "/de/"),
]

# Words that mark a host as spam, pill trade, adult content, betting, advertising or tracking.
BAD_WORDS = (
    "spam pills viagra cialis adult porn xxx casino casinos bet bets betting gambling poker roulette jackpot "
    "ad ads adserver adservice advertising doubleclick tracker trackers tracking"
).split()

# Verdict, literal word and pattern for hosts that no site rule covers. The word must stand
# by itself in the host, but digits may follow it.
HOST_PATTERNS = [("block", word, rf"^([^/]*[.-])?{word}([.-]|\d)") for word in BAD_WORDS]

# A token is a run of letters or of digits, so "spam4" holds the token "spam".
_TOKEN = "[a-z]+|[0-9]+"

_RULE = "name string, verdict string, pattern string, length int, tokens array<string>"


def site_rules(spark: SparkSession, rules: list[tuple[str, str, str]] = SITE_RULES) -> DataFrame:
    """Rules (verdict, host, path) that fit a host with its subdomains where the path starts alike."""
    rows = []
    for verdict, host, path in rules:
        whole = re.findall(_TOKEN, path.lower().rpartition("/")[0])
        tokens = [f"host:{part}" for part in re.findall(_TOKEN, host.lower())] + [f"path:{part}" for part in whole]
        pattern = f"^([^/]*\\.)?{re.escape(host)}{re.escape(path)}"
        rows.append((host + path, verdict, pattern, len(host + path), tokens or ["any:"]))
    return spark.createDataFrame(rows, _RULE)


def host_patterns(spark: SparkSession, patterns: list[tuple[str, str, str]] = HOST_PATTERNS) -> DataFrame:
    """Rules (verdict, literal word of the host, pattern) without a name. They yield to any site rule."""
    rows = [(None, verdict, pattern, 0, [f"host:{word}"]) for verdict, word, pattern in patterns]
    return spark.createDataFrame(rows, _RULE)


def address_parts(url: Column) -> tuple[Column, Column]:
    """Lower-case host and path of an address; both empty without ``://``."""
    rest = F.when(F.instr(url, "://") > 0, F.expr("substring(url, instr(url, '://') + 3)")).otherwise("")
    rest = F.regexp_extract(rest, r"(?s)^[^?#]*", 0)
    host = F.regexp_extract(rest, r"(?s)^[^/]*", 0)
    letters = "ABCDEFGHIJKLMNOPQRSTUVWXYZ"
    return F.translate(host, letters, letters.lower()), F.regexp_extract(rest, r"(?s)^[^/]*(.*)$", 1)


def _tokens(host: Column, path: Column) -> Column:
    def named(kind: str, text: Column) -> Column:
        return F.transform(F.regexp_extract_all(F.lower(text), F.lit(_TOKEN), F.lit(0)), lambda one: F.concat(F.lit(kind), one))

    return F.array_distinct(F.concat(named("host:", host), named("path:", path), F.array(F.lit("any:"))))


def judge_addresses(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """Apply ``rules`` (see ``site_rules`` and ``host_patterns``) to every ``url`` of ``pages``.

    Returns per row ``page_id``, ``host``, ``path``, ``rule`` and ``verdict``: those of the
    longest fitting rule (the first by name among equals), else no rule and the verdict
    ``otherwise``. Null addresses and those without ``://`` have an empty host and path, and
    fit no rule that names a host. Each distinct pair of host and path is judged once, so
    repeated rows cost little; further columns are ignored.
    """
    host, path = address_parts(F.col("url"))
    parts = pages.select("page_id", host.alias("host"), path.alias("path"))
    places = parts.select("host", "path").distinct()
    tokens = stored(places.select("host", "path", F.explode(_tokens(F.col("host"), F.col("path"))).alias("token")), "tokens")
    wanted = rules.select("*", F.explode("tokens").alias("token")).drop("tokens")
    seen = tokens.join(wanted.select("token").distinct(), "token").groupBy("token").agg(F.count("*").alias("times"))
    rarest = F.min_by(F.col("token"), F.struct(F.coalesce("times", F.lit(0)), "token"))
    filed = wanted.join(seen, "token", "left").groupBy("name", "verdict", "pattern", "length").agg(rarest.alias("token"))
    fitting = tokens.join(filed, "token").where(F.regexp_like(F.concat("host", "path"), F.col("pattern")))
    order = F.struct(-F.col("length"), "name", "verdict", "pattern")
    best = fitting.groupBy("host", "path").agg(F.min_by(F.struct("name", "verdict"), order).alias("best"))
    return parts.join(best, ["host", "path"], "left").select(
        "page_id",
        "host",
        "path",
        F.col("best.name").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )


def page_verdicts(spark: SparkSession, base_dir: str) -> DataFrame:
    """Verdict on the address of every page."""
    rules = site_rules(spark).union(host_patterns(spark))
    return judge_addresses(read_table(spark, base_dir, "pages"), rules)
