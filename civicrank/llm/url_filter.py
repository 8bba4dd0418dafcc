"""Verdicts on web addresses from a table of host and path rules.

Every address is expanded into the expressions that could stand in the rule
table: each suffix of its host, at the dots, with each directory above its
path.  Expressions and rules meet in an equi-join on a short prefix of their
SHA-256 digest, which keeps the keys small; the full digest then confirms the
match.  Of the rules that fit an address, the longest decides.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F

#: Hexadecimal digits of a digest that serve as join key.
PREFIX_DIGITS = 8

RULES = (("net", "/", "block"), ("example.net", "/en/", "allow"), ("example.com", "/de/", "block"), ("org", "/fr/", "allow"))


def rule_table(spark: SparkSession, rules: tuple[tuple[str, str, str], ...] = RULES) -> DataFrame:
    """Rules as ``(host, path, action)``; the action is ``allow`` or ``block``."""
    return spark.createDataFrame(list(rules), "host string, path string, action string")


def url_host(url: Column) -> Column:
    """What stands between the first ``://`` and the path, query or fragment, A to Z in lower case; empty without ``://``."""
    return _ascii_lower(F.coalesce(F.regexp_extract(url, r"(?s)^.*?://([^/?#]*)", 1), F.lit("")))


def url_path(url: Column) -> Column:
    """The path from behind the host up to the query or fragment."""
    return F.coalesce(F.regexp_extract(url, r"(?s)^.*?://[^/?#]*([^?#]*)", 1), F.lit(""))


def _ascii_lower(text: Column) -> Column:
    return F.translate(text, "ABCDEFGHIJKLMNOPQRSTUVWXYZ", "abcdefghijklmnopqrstuvwxyz")


def _directory(path: Column) -> Column:
    """A path up to its last slash."""
    return F.regexp_extract(path, r"(?s)^(.*/)?", 0)


def _expressions(labels: Column, parts: Column, most_labels: int, most_parts: int) -> Column:
    """Host suffixes times directories, no longer than the rules' own."""
    hosts = F.transform(F.sequence(F.lit(1), F.least(F.size(labels), F.lit(most_labels))),
                        lambda n: F.array_join(F.slice(labels, -n, n), "."))
    folders = F.transform(F.sequence(F.lit(0), F.least(F.size(parts) - 1, F.lit(most_parts))),
                          lambda n: F.array_join(F.concat(F.slice(parts, F.lit(1), n), F.array(F.lit(""))), "/"))
    return F.array_distinct(F.flatten(F.transform(hosts, lambda host: F.transform(
        folders, lambda folder: F.concat(host, F.lit(" "), folder)))))


def url_verdicts(pages: DataFrame, rules: DataFrame, default: str = "allow", url: str = "url",
                 key: str = "page_id") -> DataFrame:
    """``(key, host, path, rule, verdict)`` for every row of ``pages``.

    A rule fits its host and all subdomains, for paths that start with its
    own.  The rule with most characters wins; of equally long ones that with
    the longer host, then ``block``.  Addresses that no rule fits get
    ``default``.  A null address, or one without ``://``, has an empty host
    and path.  Repeated rows are answered each; rules with a null host or
    path are ignored.
    """
    given = rules.where("host is not null and path is not null").select(
        _ascii_lower(F.col("host")).alias("_host"), F.col("path").alias("_start"), "action")
    size = given.agg(F.max(F.size(F.split("_host", r"\."))), F.max(F.length("_start") - F.length(F.replace("_start", F.lit("/"))))).first()
    digest = F.sha2(F.concat("_host", F.lit(" "), _directory(F.col("_start"))), 256)
    keyed = given.select(digest.substr(1, PREFIX_DIGITS).alias("_prefix"), digest.alias("_rule_digest"), "_start", F.struct(
        (F.length("_host") + F.length("_start")).alias("size"), F.length("_host").alias("host_size"), F.col("action").alias("action"),
        F.concat("_host", "_start").alias("rule")).alias("_rule"))
    rows = pages.select(F.monotonically_increasing_id().alias("_row"), F.struct(F.col(key).alias("key")).alias("_page"),
                        url_host(F.col(url)).alias("_host"), url_path(F.col(url)).alias("_path"))
    spread = rows.select("_row", "_page", "_host", "_path", F.explode(_expressions(
        F.split("_host", r"\."), F.split("_path", "/", -1), size[0] or 1, size[1] or 0)).alias("_expression"))
    digested = spread.withColumn("_digest", F.sha2("_expression", 256)).withColumn("_prefix", F.col("_digest").substr(1, PREFIX_DIGITS))
    fits = (F.col("_digest") == F.col("_rule_digest")) & F.startswith("_path", "_start")
    best = digested.join(keyed, "_prefix", "left").groupBy("_row", "_page", "_host", "_path").agg(
        F.max(F.when(fits, F.col("_rule"))).alias("_best"))
    return best.select(
        F.col("_page.key").alias(key), F.col("_host").alias("host"), F.col("_path").alias("path"), F.col("_best.rule").alias("rule"),
        F.coalesce("_best.action", F.lit(default)).alias("verdict"))


def page_verdicts(spark: SparkSession, folder: str) -> DataFrame:
    """Verdict on the address of every page under the standing rules; what no rule names is allowed."""
    return url_verdicts(spark.read.parquet(f"{folder}/pages.parquet"), rule_table(spark))
