"""Judge URLs by pattern rules that are looked up by their rarest literal token.

Running every rule's regular expression on every URL would cost rules times
URLs.  Each rule names tokens that any URL it fits must have.  The rarest of
them, counted over the URLs at hand, is the rule's key: a URL only meets the rules
whose key is among its own tokens.  Everything is DataFrame operations.
"""

from __future__ import annotations

import re
from collections.abc import Callable

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

RULE = "rule string, verdict string, rank int, pattern string, tokens array<string>"
UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"

#: Rules that fit into the memory of every task, at some hundred bytes each.
FEW_RULES = 200_000

#: Words in a host name that mark unwanted sites.
UNWANTED = ("casino", "bets", "betting", "poker", "pills", "viagra", "porn", "xxx", "adult", "escort",
            "payday", "ads")


def host_of(url: Column) -> Column:
    """Host of a URL, A-Z in lower case; empty for null and without ``://``."""
    return F.coalesce(F.translate(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), UPPER, LOWER), F.lit(""))


def path_of(url: Column) -> Column:
    """Path of a URL up to its query or fragment; empty for null and without ``://``."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def site_rule(rule: str, verdict: str) -> tuple:
    """Rule such as ``example.org/en/``: a host with its subdomains, and how its paths start.

    Longer rules outrank shorter ones, and all of them outrank word rules.
    """
    host, slash, path = rule.partition("/")
    whole = (slash + path).rpartition("/")[0]  # the last piece of a path may go on in the URL
    tokens = re.findall("[a-z0-9]+", f"{host}/{whole.lower()}")
    return rule, verdict, len(rule), rf"^([^/]*\.)?{re.escape(host)}{re.escape(slash + path)}", tokens


def word_rule(word: str, verdict: str = "block") -> tuple:
    """Rule for hosts that have ``word`` between dots or hyphens; it has no name and rank 0."""
    return None, verdict, 0, rf"^([^/]*[.-])?{re.escape(word)}([.-][^/]*)?(/|$)", [word]


def rule_table(spark: SparkSession, rules: list[tuple]) -> DataFrame:
    return spark.createDataFrame(rules, RULE)


def tokens_of(target: Column) -> Column:
    """Distinct runs of letters and digits in lower case."""
    return F.array_distinct(F.regexp_extract_all(F.translate(target, UPPER, LOWER), F.lit("([a-z0-9]+)"), F.lit(1)))


def keyed(rules: DataFrame, tokens: DataFrame, lookup: Callable[[DataFrame], DataFrame]) -> DataFrame:
    """``rules`` with a column ``token``: the rarest of each rule's tokens among those of the URLs."""
    wanted = rules.select(F.explode("tokens").alias("token")).distinct()
    counts = tokens.join(lookup(wanted), "token").groupBy("token").agg(F.count("*").alias("urls"))
    listed = rules.withColumn("token", F.explode("tokens")).join(lookup(counts), "token", "left").fillna(0, "urls")
    return listed.groupBy("rule", "verdict", "rank", "pattern").agg(F.min_by("token", F.struct("urls", "token")).alias("token"))


def judge_urls(pages: DataFrame, rules: DataFrame, default: str = "allow") -> DataFrame:
    """Columns page_id, host, path, rule and verdict for each row of ``pages`` (page_id, url).

    The fitting rule of the highest rank decides; between equal ranks, ``block``
    goes first.  URLs that no rule fits, null ones among them, get ``default``.
    Up to ``FEW_RULES`` rules are sent to every task; more are joined by shuffling.
    """
    few = rules.limit(FEW_RULES + 1).count() <= FEW_RULES
    lookup = F.broadcast if few else lambda table: table
    parsed = pages.select("page_id", host_of(F.col("url")).alias("host"), path_of(F.col("url")).alias("path"))
    targets = parsed.select("host", "path").distinct().withColumn("target", F.concat("host", "path"))
    tokens = targets.withColumn("token", F.explode(tokens_of(F.col("target"))))
    hits = tokens.join(lookup(keyed(rules, tokens, lookup)), "token").where(F.expr("regexp_like(target, pattern)"))
    best = hits.groupBy("host", "path").agg(F.max_by(
        F.struct("rule", "verdict"), F.struct("rank", F.col("verdict") == "block", "rule")).alias("best"))
    return parsed.join(best, ["host", "path"], "left").select(
        "page_id", "host", "path", "best.rule", F.coalesce("best.verdict", F.lit(default)).alias("verdict"))
