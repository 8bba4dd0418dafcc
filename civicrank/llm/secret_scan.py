"""Search for secrets in every version of a collection of texts.

A ledger keeps, for each different text (by SHA-256) and each version of the
rules, what was found.  A scan reads only texts that the ledger doesn't hold
under the current rules, adds them, and joins the findings back to all paths
that have or had the text.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

import hashlib
from dataclasses import astuple, dataclass

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.sources.sinks import new_run_folder, path_exists


@dataclass(frozen=True)
class Rule:
    """A kind of secret: matches of ``pattern`` whose ``group`` has ``least`` characters or more."""

    kind: str
    pattern: str
    group: int = 0
    least: int = 1


RULES = (
    Rule("assign", r"((?i:password|passwd|secret|token|api_?key))[\"']?\x20*[:=]\x20*[\"']?([A-Za-z0-9+/_.=-]+)", 2, 8),
    Rule("access", r"AKIA[A-Z0-9]+", 0, 16),
    Rule("hex", r"[0-9a-f]{32,}"),
    Rule("private_key", r"-----BEGIN [A-Z ]*PRIVATE KEY-----[A-Za-z0-9+/=\s]+-----END [A-Z ]*PRIVATE KEY-----"),
    Rule("github", r"gh[pousr]_[A-Za-z0-9]{36,}"),
    Rule("slack", r"xox[abprs]-[A-Za-z0-9-]{10,}"),
)


def rules_version(rules: tuple[Rule, ...]) -> str:
    return hashlib.sha256(repr([astuple(rule) for rule in rules]).encode()).hexdigest()[:16]


def _matches(number: int, rule: Rule) -> F.Column:
    """An array with one element per match of a rule in ``text``, and one for the rest; null if there is no match."""
    pattern = F.lit(rule.pattern)
    found = F.arrays_zip(
        F.transform(F.split("text", rule.pattern, -1), lambda part: F.length(part)).alias("gap"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(0)), lambda match: F.length(match)).alias("size"),
        F.transform(F.regexp_extract_all("text", pattern, F.lit(rule.group)), lambda value: F.length(value)).alias("value"))
    numbered = F.transform(found, lambda match, at: F.struct(
        F.lit(number).alias("rule"), at.alias("at"), match["gap"].alias("gap"), match["size"].alias("size"),
        match["value"].alias("value")))
    return F.when(F.col("text").rlike(rule.pattern), numbered)


def _spans(texts: DataFrame, rules: tuple[Rule, ...]) -> DataFrame:
    """``(blob, spans)`` for texts with a finding; spans hold start, end (code points, exclusive) and the rule's number.

    Splitting a text at a pattern gives the parts between its matches, so a
    running sum over the lengths of parts and matches gives the positions.
    """
    every = F.flatten(F.array_compact(F.array(*(_matches(number, rule) for number, rule in enumerate(rules)))))
    matches = texts.select("blob", F.explode(every).alias("m")).select("blob", "m.*").where("size is not null")
    through = Window.partitionBy("blob", "rule").orderBy("at")
    ends = matches.withColumn("end", F.sum(F.col("gap") + F.col("size")).over(through))
    least = F.get(F.array(*(F.lit(rule.least) for rule in rules)), F.col("rule"))
    return ends.where(F.col("value") >= least).groupBy("blob").agg(F.sort_array(F.collect_list(F.struct(
        (F.col("end") - F.col("size")).alias("start"), "rule", "end"))).alias("spans"))


def _ledger(spark: SparkSession, folder: str) -> DataFrame | None:
    """What the ledger in ``folder`` holds, or None before the first scan that was written to its end."""
    return spark.read.parquet(folder) if path_exists(spark, f"{folder}/_SUCCESS") else None


def scan_versions(versions: DataFrame, ledger: str, rules: tuple[Rule, ...] = RULES, text: str = "text",
                  path: str = "doc_id") -> DataFrame:
    """``(path, spans)`` for every row of ``versions``: all findings in its text.

    ``ledger`` is the folder of the ledger; it is created or added to, so a
    text that stands there is not read again.  Spans hold ``start``, ``rule``
    (number in ``rules``) and ``end``.  Null texts count as empty.  Repeated
    rows are answered each; other columns are not read.
    """
    spark, version = versions.sparkSession, rules_version(rules)
    rows = versions.select(F.col(path), F.coalesce(text, F.lit("")).alias("text")).withColumn(
        "blob", F.unhex(F.sha2("text", 256)))
    different = rows.groupBy("blob").agg(F.first("text").alias("text"))
    known = _ledger(spark, ledger)
    if known is not None:
        different = different.join(known.where(F.col("version") == version).select("blob"), "blob", "left_anti")
    found = _spans(different, rules)
    seen = rows.select("blob").distinct()
    if known is not None:
        seen = seen.join(known.where(F.col("version") == version).select("blob"), "blob", "left_anti")
    seen.join(found, "blob", "left").select("blob", F.lit(version).alias("version"), "spans").write.mode("append").parquet(ledger)
    findings = spark.read.parquet(ledger).where((F.col("version") == version) & F.col("spans").isNotNull())
    return rows.select(path, "blob").join(findings.select("blob", "spans").dropDuplicates(["blob"]), "blob", "left").select(
        path, F.coalesce("spans", F.array().cast("array<struct<start:bigint,rule:int,end:bigint>>")).alias("spans"))


def secret_digests(findings: DataFrame, rules: tuple[Rule, ...] = RULES, path: str = "doc_id") -> DataFrame:
    """Counts and written spans of the three base kinds, and the spans of all kinds."""
    kind = F.array(*(F.lit(rule.kind) for rule in rules))
    count = lambda n: F.size(F.filter("spans", lambda s: s["rule"] == n)).cast("long")
    written = lambda spans: F.array_join(F.transform(spans, lambda s: F.concat_ws(
        ":", F.get(kind, s["rule"]), s["start"].cast("string"), s["end"].cast("string"))), ",")
    return findings.select(
        path, count(0).alias("n_assign"), count(1).alias("n_access"), count(2).alias("n_hex"),
        F.sha2(written(F.filter("spans", lambda s: s["rule"] < 3)), 256).alias("base_sha256"), written(F.col("spans")).alias("spans"))


def document_secrets(spark: SparkSession, folder: str) -> DataFrame:
    """Secrets in every document, found through a fresh ledger in the shared scratch folder."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return secret_digests(scan_versions(docs, new_run_folder(spark, "secret-ledger")))
