"""Raw delimited sources: the engagement log and the program file.

* Interactions: headerless, tab-separated, Latin-1 text with the columns
  ``user_id, item_id, rating, timestamp``.  The score is kept as text so the
  input checks can count unparseable values instead of failing the read.
* Programs: headerless, pipe-separated, Latin-1 lines
  ``item_id|title|start_date|end_date|info_url|flag|flag|...`` with as many
  genre flags as the line carries.  Each line is read whole (CSV reader with
  an unused separator, so the Latin-1 decoding applies) and split in the JVM.

Quoting is disabled on both formats: titles are free text and may contain
quote characters.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.functions.columns import primary_position
from civicrank.operators.catalogue import category_of_position

LATIN1 = "ISO-8859-1"
INTERACTIONS_SCHEMA = "user_id long, item_id long, rating string, timestamp long"
# A separator that never occurs in the program file, to read each line whole.
WHOLE_LINE_SEP = "\u0001"
NO_QUOTE = "\u0000"


def read_interactions(spark: SparkSession, path: str) -> DataFrame:
    """Tab-separated interactions with a fixed schema; empty fields are NULL."""
    return (
        spark.read.schema(INTERACTIONS_SCHEMA)
        .option("sep", "\t").option("header", False).option("encoding", LATIN1)
        .option("quote", NO_QUOTE).option("mode", "PERMISSIVE")
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )


def read_item_lines(spark: SparkSession, path: str) -> DataFrame:
    """Program lines split into fields: id, title, dates, link and the flag array."""
    lines = (
        spark.read.schema("line string")
        .option("sep", WHOLE_LINE_SEP).option("header", False).option("encoding", LATIN1)
        .option("quote", NO_QUOTE)
        .option("ignoreLeadingWhiteSpace", False).option("ignoreTrailingWhiteSpace", False)
        .csv(path)
    )
    parts = F.split(F.coalesce(F.col("line"), F.lit("")), r"\|", -1)

    def field(i):
        v = F.get(parts, i)
        return F.when(v == "", F.lit(None).cast("string")).otherwise(v)

    flags = F.transform(F.slice(parts, 6, F.greatest(F.size(parts) - 5, F.lit(0))),
                        lambda x: x.try_cast("int"))
    return lines.select(
        field(0).try_cast("long").alias("item_id"),
        field(1).alias("title"),
        field(2).alias("start_date"),
        field(3).alias("end_date"),
        field(4).alias("info_url"),
        F.when(F.size(parts) > 5, flags).alias("genre_flags"),
    )


def read_items(spark: SparkSession, path: str, genres: DataFrame, n_positions: int = 19) -> DataFrame:
    """One row per program line: id, title as written, primary category."""
    lines = read_item_lines(spark, path)
    base = lines.select("item_id", F.col("title").alias("item_name"),
                        primary_position("genre_flags").alias("_pos"))
    return category_of_position(base, genres, "_pos", n_positions).drop("_pos")


def load_raw(spark: SparkSession, interactions_path: str, items_path: str, genres: DataFrame,
             out_dir: str) -> tuple[DataFrame, DataFrame]:
    """Read both raw files and overwrite the canonical headed CSV tables.

    Returns the canonical (interactions, items) tables as read back.
    """
    inter = read_interactions(spark, interactions_path)
    items = read_items(spark, items_path, genres)
    ipath = os.path.join(out_dir, "interactions")
    tpath = os.path.join(out_dir, "items")
    # Canonical tables use standard CSV quoting, so commas and quotes in
    # titles survive; white space is kept as written.
    opts = {"header": True, "quote": '"', "escape": '"', "ignoreLeadingWhiteSpace": False,
            "ignoreTrailingWhiteSpace": False}
    for df, p in ((inter, ipath), (items, tpath)):
        df.write.mode("overwrite").options(**opts).csv(p)
    back = spark.read.schema(INTERACTIONS_SCHEMA).options(**opts).csv(ipath)
    items_back = spark.read.schema("item_id long, item_name string, category string").options(**opts).csv(tpath)
    return back, items_back
