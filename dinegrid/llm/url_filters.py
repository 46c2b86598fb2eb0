"""Pattern rules for URLs, looked up through their rarest literal token.

Trying every rule on every URL costs rules x URLs regular expressions.  Instead each
rule is filed under the one of its literal tokens that the fewest URLs contain; the
tokens of a URL fetch its candidate rules, and only those run their expression.
"""

from __future__ import annotations

import re
from typing import NamedTuple

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from dinegrid.llm.columns import field, unwrapped, wrapped

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
TOKEN = "[A-Za-z0-9]+"
ANY = ""  # filed under this token, a rule without a literal is a candidate for every URL


class Rule(NamedTuple):
    """``pattern`` is searched for in host + path; every string it fits holds all ``tokens``."""

    rule: str
    pattern: str
    tokens: list[str]
    verdict: str
    site: bool


def site_rule(host: str, path: str, verdict: str) -> Rule:
    """A rule for a host with its subdomains, and for paths that start with ``path``."""
    text = host + path
    # A last token that the path may continue isn't a whole token of the URL.
    whole = text if not text[-1:].isalnum() else re.sub(f"{TOKEN}$", "", text)
    return Rule(text, rf"^([^/]*\.)?\Q{text}\E", re.findall(TOKEN, whole), verdict, True)


def host_word_rule(word: str, verdict: str) -> Rule:
    """A rule for every host that has ``word`` as one of its dotted labels."""
    return Rule(word, rf"^([^/]*\.)?\Q{word}\E(\.|/|$)", re.findall(TOKEN, word), verdict, False)


# Host labels of pages that sell, gamble, track or are made for search engines only.
SPAM_LABELS = ("ads-track", "adult-x", "casino-win", "cheap-pills", "free-bets", "spam-farm")


def rule_table(spark: SparkSession, rules: list[Rule]) -> DataFrame:
    return spark.createDataFrame(rules, "rule string, pattern string, tokens array<string>, verdict string, site boolean")


def host_of(url: Column) -> Column:
    """The part after the first ``://`` up to the path, query or fragment; A-Z lower-cased."""
    return F.translate(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")), UPPER, LOWER)


def path_of(url: Column) -> Column:
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def judge_urls(pages: DataFrame, rules: DataFrame, url: str = "url", default: str = "allow") -> DataFrame:
    """``pages`` with host, path, rule, pattern_rule and verdict of each URL.

    Site rules come before other patterns, and the longest rule of a kind wins (the
    alphabetically last of equally long ones).  ``rule`` names the site rule,
    ``pattern_rule`` another rule that decided.  Equal URLs are judged once; a null URL
    or one without ``://`` has an empty host and path and gets the default verdict.
    The new columns replace input columns of their names.
    """
    urls = pages.select(F.col(url).alias("_url")).where(F.col("_url").isNotNull()).distinct()
    target = F.concat(host_of(F.col("_url")), path_of(F.col("_url")))
    found = F.regexp_extract_all(target, F.lit(f"({TOKEN})"), F.lit(1))
    tokens = urls.select("_url", target.alias("_target"), F.explode(F.array_distinct(F.concat(found, F.array(F.lit(ANY))))).alias("_token"))

    literal = rules.select("rule", "site", F.explode(F.array_append("tokens", ANY)).alias("_token"))
    seen = tokens.join(literal.select("_token").distinct(), "_token").groupBy("_token").agg(F.count(F.lit(1)).alias("_seen"))
    rarest = (literal.join(seen, "_token", "left").groupBy("rule", "site")
              .agg(F.min(F.struct(F.coalesce("_seen", F.lit(0)).alias("n"), (F.col("_token") == ANY).alias("any"), F.col("_token").alias("token"))).alias("_at"))
              .select("rule", "site", F.col("_at.token").alias("_token")))
    index = rules.join(rarest, ["rule", "site"]).select("_token", "rule", "pattern", "verdict", "site")

    fits = tokens.join(index, "_token").where(F.rlike("_target", F.col("pattern")))
    rank = F.struct("site", F.length("rule"), "rule", "verdict")
    best = fits.groupBy("_url").agg(F.max(rank).alias("_best"))
    return unwrapped(wrapped(pages).join(best, field(url) == F.col("_url"), "left"), pages.columns, {
        "host": host_of(field(url)), "path": path_of(field(url)),
        "rule": F.when(F.col("_best.site"), F.col("_best.rule")),
        "pattern_rule": F.when(~F.col("_best.site"), F.col("_best.rule")),
        "verdict": F.coalesce("_best.verdict", F.lit(default)),
    })
