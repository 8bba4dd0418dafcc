"""Standard table fed by checked engagements, and the quarantine of those that failed.

Each merge writes new tables and leaves the earlier ones as they are, so a
stopped merge can simply run again.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators.quality import REASON_DUPLICATE, clean_interactions, rejected_interactions
from civicrank.sources.sinks import write_table

ROW = ("user_id", "item_id", "rating", "timestamp", "received_at")


def standard_rows(clean: DataFrame, released: bool) -> DataFrame:
    """Clean rows as rows of the standard table, before they are combined per resident and program."""
    return clean.select("user_id", "item_id", "rating", "timestamp", F.lit(1).cast("long").alias("interaction_count"),
                        F.lit(int(released)).cast("long").alias("n_released"))


def combined(rows: DataFrame) -> DataFrame:
    """One row per resident and program: highest rating, latest time, and counts."""
    return rows.groupBy("user_id", "item_id").agg(
        F.max("rating").alias("rating"), F.max("timestamp").alias("timestamp"),
        F.sum("interaction_count").alias("interaction_count"), F.sum("n_released").alias("n_released"))


def first_check(ratings: DataFrame, catalogue: DataFrame, folder: str, params: Params = Params()) -> tuple[DataFrame, DataFrame]:
    """Standard table of the rows that pass, and quarantine of the others with their reasons; both stored below ``folder``."""
    spark = ratings.sparkSession
    standard = write_table(combined(standard_rows(clean_interactions(ratings, catalogue, params), released=False)),
                           os.path.join(folder, "standard"))
    quarantine = write_table(rejected_interactions(ratings, catalogue, params), os.path.join(folder, "quarantine"))
    return spark.read.parquet(standard), spark.read.parquet(quarantine)


def release(standard: DataFrame, quarantine: DataFrame, catalogue: DataFrame, folder: str,
            params: Params = Params()) -> tuple[DataFrame, DataFrame]:
    """Check the quarantine against a repaired ``catalogue``: the new standard table and quarantine, stored below ``folder``.

    Rows that pass now are merged and leave the quarantine; the others stay
    with the reasons that still apply.  A row that is only there as the
    repetition of an accepted one stays, so nothing is counted twice and a
    second release changes nothing.
    """
    spark = standard.sparkSession
    repeats_only = F.array_contains("reasons", REASON_DUPLICATE) & (F.size("reasons") == 1)
    again = quarantine.where(~repeats_only).select(*ROW)
    merged = standard.unionByName(standard_rows(clean_interactions(again, catalogue, params), released=True))
    remaining = quarantine.where(repeats_only).unionByName(rejected_interactions(again, catalogue, params))
    return (spark.read.parquet(write_table(combined(merged), os.path.join(folder, "standard"))),
            spark.read.parquet(write_table(remaining, os.path.join(folder, "quarantine"))))
