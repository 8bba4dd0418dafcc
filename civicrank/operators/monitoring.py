"""Monitoring reports: arrival lateness, quality trend, engagement summaries.

Each report is one grouped aggregation over the engagement log (or over
train rows), combined map-side before its shuffle.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.functions.columns import rating_is_valid, timestamp_is_valid, utc_month
from civicrank.operators.catalogue import catalogue_ids
from civicrank.operators.quality import missing_id


def late_arrival_report(ratings: DataFrame, params: Params = Params()) -> DataFrame:
    """Rows, late rows (> 1 day after a valid event time) and worst lateness per arrival month."""
    valid_ts = timestamp_is_valid("timestamp", params.timestamp_cutoff)
    lateness = F.unix_micros("received_at") / F.lit(1e6) - F.col("timestamp")
    r = ratings.select(utc_month("received_at").alias("month"),
                       F.when(valid_ts, lateness).alias("lateness"))
    return r.groupBy("month").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(F.col("lateness") > 86400).alias("n_late"),
        (F.max("lateness") / F.lit(86400.0)).alias("max_lateness_days"),
    ).select("month", F.col("n_rows").cast("long"), F.col("n_late").cast("long"), "max_lateness_days")


def quality_trend_by_month(ratings: DataFrame, catalogue: DataFrame, params: Params = Params()) -> DataFrame:
    """Violation counts of each input rule per arrival month."""
    known = catalogue_ids(catalogue).withColumn("_known", F.lit(True))
    per = ratings.select(
        utc_month("received_at").alias("month"), "user_id", "item_id", "rating", "timestamp")
    # Count per (month, item) first so the catalogue join sees one row per program and month.
    flags = per.select(
        "month", "item_id",
        missing_id().cast("int").alias("m"),
        (~rating_is_valid("rating", params.rating_min, params.rating_max)).cast("int").alias("r"),
        (~timestamp_is_valid("timestamp", params.timestamp_cutoff)).cast("int").alias("t"),
    ).groupBy("month", "item_id").agg(
        F.count(F.lit(1)).alias("n"), F.sum("m").alias("m"), F.sum("r").alias("r"), F.sum("t").alias("t"))
    j = flags.join(known, "item_id", "left")
    return j.groupBy("month").agg(
        F.sum("n").alias("n_rows"), F.sum("m").alias("n_missing_ids"),
        F.sum("r").alias("n_invalid_ratings"), F.sum("t").alias("n_invalid_timestamps"),
        F.sum(F.when(F.col("_known").isNull(), F.col("n")).otherwise(F.lit(0))).alias("n_orphans"),
    ).select("month", *[F.col(c).cast("long") for c in
                        ["n_rows", "n_missing_ids", "n_invalid_ratings", "n_invalid_timestamps", "n_orphans"]])


def category_engagement_summary(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Rows, reach, programs and mean score per program category."""
    j = clean.join(items.select("item_id", "category"), "item_id", "inner")
    return j.groupBy("category").agg(
        F.count(F.lit(1)).alias("n_rows"), F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"), F.avg("rating").alias("avg_rating"),
    ).select("category", F.col("n_rows").cast("long"), F.col("n_users").cast("long"),
             F.col("n_items").cast("long"), F.col("avg_rating").cast("double"))


def user_history_segments(history: DataFrame, cold_below: int = 3, regular_from: int = 20) -> DataFrame:
    """Users and train rows per history segment: cold, light, regular."""
    h = F.col("history")
    seg = F.when(h < cold_below, "cold").when(h < regular_from, "light").otherwise("regular")
    return history.groupBy(seg.alias("segment")).agg(
        F.count(F.lit(1)).alias("n_users"), F.sum("history").alias("n_train_rows"),
    ).select("segment", F.col("n_users").cast("long"), F.col("n_train_rows").cast("long"))
