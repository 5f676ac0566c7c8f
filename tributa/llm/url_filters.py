"""Allow and block rules for URLs, found by hash prefixes.

Each distinct URL is expanded into the expressions that a rule could name it by: every suffix of
its host with every prefix of its path that is as long as some rule's path. Expressions and rules
meet in an equi-join on the first digits of their digests; the full digests confirm a rule, and
the longest confirmed rule decides. The cost for a URL doesn't depend on the number of rules.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

UPPER, LOWER = "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz"
PREFIX = 8
"""Hex digits of the digest that expressions and rules are joined on."""


def url_host(url: Column) -> Column:
    """What stands between the first :// and the next /, ? or #, with A-Z in lower case; else empty."""
    host = F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://([^/?#]*)", 1)
    return F.translate(host, UPPER, LOWER)


def url_path(url: Column) -> Column:
    """What follows the host, up to ? or #; empty without ://."""
    return F.regexp_extract(F.coalesce(url, F.lit("")), r"(?s)^.*?://[^/?#]*([^?#]*)", 1)


def expressions(host: Column, path: Column, lengths: list[int]) -> Column:
    """Every suffix of the host, by its labels, with each prefix of the path of a given length."""
    labels = F.split(host, r"\.")
    suffixes = F.transform(
        F.sequence(F.lit(1), F.size(labels)), lambda i: F.array_join(F.slice(labels, i, F.size(labels)), ".")
    )
    fitting = F.filter(F.array(*(F.lit(n) for n in lengths)), lambda n: n <= F.length(path))
    return F.flatten(F.transform(suffixes, lambda s: F.transform(fitting, lambda n: F.concat(s, F.substring(path, F.lit(1), n)))))


def judge_urls(pages: DataFrame, rules: DataFrame, otherwise: str = "allow") -> DataFrame:
    """One row per row of pages (page_id, url): page_id, host, path, rule, verdict.

    rules: host, path (empty, or from its first /), verdict. A rule fits its host and all
    subdomains where the URL's path starts with the rule's. Of the fitting rules the longest
    decides; of rules that are equal but for the verdict, the one whose verdict sorts last, so
    block goes before allow. Without a rule, rule is null and verdict is `otherwise`. Null URLs
    and those without :// have an empty host and path, and no rule fits them. Rules with a null
    or an empty host fit nothing.
    """
    named = (
        rules.where("host != '' and path is not null")
        .groupBy(F.concat(F.translate("host", UPPER, LOWER), "path").alias("rule"), F.length("path").alias("path_length"))
        .agg(F.max("verdict").alias("verdict"))
        .withColumn("digest", F.sha2("rule", 256))
    )
    lengths = sorted(r.path_length for r in named.select("path_length").distinct().collect())  # at most a URL's length
    urls = pages.select("url").where("url is not null").distinct()
    found = (
        urls.select("url", F.explode(expressions(url_host(F.col("url")), url_path(F.col("url")), lengths or [0])).alias("named"))
        .select("url", F.sha2("named", 256).alias("u_digest"))
        .withColumn("key", F.substring("u_digest", 1, PREFIX))
        .join(named.withColumn("key", F.substring("digest", 1, PREFIX)), "key")
        .where("u_digest = digest")
        .groupBy("url")
        .agg(F.max(F.struct(F.length("rule").alias("n"), "rule", "verdict")).alias("best"))
    )
    return pages.select("page_id", "url").join(found, "url", "left").select(
        "page_id",
        url_host(F.col("url")).alias("host"),
        url_path(F.col("url")).alias("path"),
        F.col("best.rule").alias("rule"),
        F.coalesce("best.verdict", F.lit(otherwise)).alias("verdict"),
    )
