"""Removal of runs of lines that repeat across a corpus.

Lines are compared by hash.  Winnowing selects the smallest line hash of every
window of consecutive lines that just holds ``min_words`` words, so two places
that share a run of that many words always share a selected fingerprint.
Windows whose fingerprint is selected in one place only cannot repeat and
are left out early.  The others are matched whole, once anchored at their
first and once at their last line; overlapping matches join into runs, which
extends each match in both directions as far as the text agrees.  The first
occurrence of a run in order of document and line stays, later ones go.  Where
a text repeats itself with overlaps, lines of a first occurrence stay even if
they also belong to a later copy of another run of the same text.

Everything runs as DataFrame operations.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.llm.storage import kept

MIN_WORDS = 50
WORD = r"[^\x20\x09-\x0D]+"


def _lines(docs: DataFrame) -> DataFrame:
    """Lines with a word: ``(_doc, _copy, line, hash, first, last)``, words numbered through the document.

    Rows that repeat key and text count as one document.
    """
    lines = docs.select("_doc", "_copy", F.posexplode(F.split("_text", "\n", -1)).alias("line", "_line")).select(
        "_doc", "_copy", "line", F.xxhash64("_line").alias("hash"),
        F.regexp_count("_line", F.lit(WORD)).cast("long").alias("_words")).where(
        "_words > 0").repartition("_doc", "_copy").distinct()
    through = Window.partitionBy("_doc", "_copy").orderBy("line")
    return lines.withColumn("last", F.sum("_words").over(through)).select(
        "_doc", "_copy", "line", "hash", (F.col("last") - F.col("_words") + 1).alias("first"), "last")


def _windows(lines: DataFrame, min_words: int) -> DataFrame:
    """Shortest windows of ``min_words`` words from every line onwards and from every line backwards.

    ``(_doc, _copy, start, end, mark, content)``: first and last line, the
    selected fingerprint and the hash of all lines.
    """
    whole = Window.partitionBy("_doc", "_copy")
    onward = whole.orderBy("first").rangeBetween(0, min_words - 1)
    backward = whole.orderBy("last").rangeBetween(1 - min_words, 0)
    sides = []
    for frame in (onward, backward):
        sides.append(F.struct(
            F.min("line").over(frame).alias("start"), F.max("line").over(frame).alias("end"),
            (F.max("last").over(frame) - F.min("first").over(frame) + 1).alias("words"),
            F.min("hash").over(frame).alias("mark"),
            F.xxhash64(F.collect_list("hash").over(frame)).alias("content")))
    found = lines.select("_doc", "_copy", *(side.alias(f"_side{i}") for i, side in enumerate(sides)))
    return found.select("_doc", "_copy", F.explode(F.array("_side0", "_side1")).alias("window")).select(
        "_doc", "_copy", "window.*").where(F.col("words") >= min_words).drop("words").distinct()


def repeated_runs(docs: DataFrame, min_words: int = MIN_WORDS, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(_doc, _copy, start, end)``: runs of lines, by number from 0, that occur earlier in the corpus.

    ``_doc`` is the document's key and ``_copy`` the hash of its text.
    """
    windows = kept(_windows(_lines(_keyed(docs, text, key)), min_words))
    marks = windows.groupBy("mark").agg(
        F.min(F.struct("_doc", "_copy", "start")).alias("low"), F.max(F.struct("_doc", "_copy", "start")).alias("high")
    ).where("low != high").select("mark")
    shared = windows.join(marks, "mark", "left_semi")
    place = F.struct("_doc", "_copy", "start")
    first = shared.groupBy("content").agg(F.min(place).alias("original"), F.count("*").alias("times")).where("times > 1")
    later = _without_first_copies(shared.join(first.drop("times"), "content").withColumn("place", place))
    before = Window.partitionBy("_doc", "_copy").orderBy("start", "end")
    reach = F.max("end").over(before.rowsBetween(Window.unboundedPreceding, -1))
    opened = later.select("_doc", "_copy", "start", "end", F.coalesce(F.col("start") > reach, F.lit(True)).alias("new"))
    return opened.withColumn("run", F.sum(F.col("new").cast("int")).over(before)).groupBy("_doc", "_copy", "run").agg(
        F.min("start").alias("start"), F.max("end").alias("end")).drop("run")


def _without_first_copies(matches: DataFrame) -> DataFrame:
    """The later copies among the matches; copies of the own text lose lines that a first occurrence holds."""
    by_start = Window.partitionBy("_doc", "_copy").orderBy("start")
    is_first = F.col("place") == F.col("original")
    held_to = F.max(F.when(is_first, F.col("end"))).over(by_start.rangeBetween(Window.unboundedPreceding, 0))
    held_from = F.min(F.when(is_first, F.col("start"))).over(by_start.rangeBetween(1, Window.unboundedFollowing))
    own = F.col("original._doc").eqNullSafe(F.col("_doc")) & (F.col("original._copy") == F.col("_copy"))
    return matches.withColumns({"held_to": held_to, "held_from": held_from}).where(~is_first).select(
        "_doc", "_copy",
        F.when(own, F.greatest("start", F.col("held_to") + 1)).otherwise(F.col("start")).alias("start"),
        F.when(own, F.least("end", F.col("held_from") - 1)).otherwise(F.col("end")).alias("end")).where("start <= end")


def _keyed(docs: DataFrame, text: str, key: str) -> DataFrame:
    return docs.select(F.col(key).alias("_doc"), F.xxhash64(F.col(text)).alias("_copy"), F.col(text).alias("_text"))


def drop_repeated_lines(docs: DataFrame, min_words: int = MIN_WORDS, text: str = "text", key: str = "doc_id",
                        removed: str | None = None) -> DataFrame:
    """``docs`` with later copies of repeated runs of lines cut out of ``text``.

    Every row stays, with its other columns unchanged; a text that consists
    of repeated runs only becomes empty.  ``removed`` names a column for the
    number of lines cut.  Null and empty texts stay as they are.  Rows that
    share key and text count as one document and change alike; a null key is
    a key of its own that comes first.
    """
    runs = repeated_runs(docs, min_words, text, key).groupBy("_doc", "_copy").agg(
        F.sort_array(F.collect_list(F.struct("start", "end"))).alias("_runs"))
    given = docs.select(F.struct(*(F.col(f"`{c}`") for c in docs.columns)).alias("row"))
    body = F.col("row").getField(text)
    joined = given.join(runs, F.col("row").getField(key).eqNullSafe(F.col("_doc")) & (F.xxhash64(body) == F.col("_copy")), "left")
    count = F.size("_runs")
    part = lambda i: F.slice(
        F.col("_lines"), F.when(i == 0, 1).otherwise(F.get("_runs.end", i - 1) + 2),
        F.when(i == count, F.size("_lines")).otherwise(F.get("_runs.start", i))
        - F.when(i == 0, 0).otherwise(F.get("_runs.end", i - 1) + 1))
    rest = F.concat_ws("\n", F.flatten(F.transform(F.sequence(F.lit(0), count), part)))
    cut = F.when(F.col("_runs").isNull(), body).otherwise(rest)
    lost = F.aggregate("_runs", F.lit(0).cast("long"), lambda n, run: n + run["end"] - run["start"] + 1)
    extra = [F.coalesce(lost, F.lit(0)).cast("long").alias(removed)] if removed else []
    return joined.withColumn("_lines", F.when(F.col("_runs").isNotNull(), F.split(body, "\n", -1))).select(
        *((cut if c == text else F.col("row").getField(c)).alias(c) for c in docs.columns), *extra)


def documents_without_repeated_lines(spark: SparkSession, folder: str) -> DataFrame:
    """All documents, with later copies of repeated line runs of 50 words or more removed."""
    docs = spark.read.parquet(f"{folder}/documents.parquet")
    return drop_repeated_lines(docs.select("doc_id", "text"), removed="removed_lines")
