"""One-pass approximate profiles of the engagement log.

Spark's sketches are mergeable aggregates: every partition builds its own
sketch and only sketches cross the shuffle, so the cost does not depend on
how skewed the keys are.

* quantiles - ``percentile_approx`` (Greenwald-Khanna summaries) with a rank
  error of 1 / accuracy;
* distinct reach - HyperLogLog sketches that start small and grow with the
  residents seen, so that many little-used programs need little memory; capped
  by the exact row count, which bounds any distinct count;
* heavy programs - per-program counts are combined map-side, so the shuffle
  carries one row per program and partition; the threshold is then exact.
"""

from __future__ import annotations

import math

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

QUANTILE_ACCURACY = 10_000
REACH_RSD = 0.01


def approx_profile_quantiles(ratings: DataFrame, accuracy: int = QUANTILE_ACCURACY) -> DataFrame:
    """Approximate median per user, and median and 95th percentile per item."""
    r = ratings.where(F.col("user_id").isNotNull()).select("user_id", "item_id")
    per_user = r.groupBy("user_id").agg(F.count("item_id").alias("c"))
    per_item = r.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
    u = per_user.agg(F.percentile_approx("c", 0.5, accuracy).alias("mu"))
    i = per_item.agg(F.percentile_approx("c", [0.5, 0.95], accuracy).alias("qi"))
    from civicrank.operators.frames import join_single_rows
    j = join_single_rows(u, i)
    return j.select(
        F.col("mu").cast("double").alias("median_interactions_per_user"),
        F.col("qi")[0].cast("double").alias("median_interactions_per_item"),
        F.col("qi")[1].cast("double").alias("p95_interactions_per_item"),
    )


def approx_item_reach(clean: DataFrame, rsd: float = REACH_RSD) -> DataFrame:
    """Exact rows and estimated distinct users per program."""
    agg = clean.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.hll_sketch_estimate(F.hll_sketch_agg("user_id", F.lit(math.ceil(2 * math.log2(1.04 / rsd))))).alias("est"))
    return agg.select("item_id", F.col("n_rows").cast("long"),
                      F.least(F.col("est"), F.col("n_rows")).cast("long").alias("reach_estimate"))


def heavy_hitter_programs(clean: DataFrame, share: float = 0.01) -> DataFrame:
    """Programs holding at least ``share`` of all clean rows, with their counts."""
    per_item = clean.groupBy("item_id").agg(F.count(F.lit(1)).alias("est_count"))
    total = per_item.agg(F.sum("est_count").alias("_n"))
    from civicrank.operators.features import attach
    j = attach(per_item, total)
    return j.where(F.col("est_count") >= F.lit(share) * F.col("_n")) \
        .select("item_id", F.col("est_count").cast("long"))
