"""Estimates of distinct residents per program."""

from __future__ import annotations

from pyspark.sql import functions as F

from civicrank.operators import sketches


def test_a_thousand_residents_are_counted_nearly_exactly(spark):
    # 30 programs with 1,000 residents each, every row twice.
    rows = spark.range(30 * 1000).select((F.col("id") % 30).alias("item_id"), F.floor(F.col("id") / 30).alias("user_id"))
    found = sketches.approx_item_reach(rows.union(rows)).collect()
    assert len(found) == 30 and {r.n_rows for r in found} == {2000}
    assert all(abs(r.reach_estimate - 1000) <= 2 for r in found)


def test_many_residents_are_estimated_closely(spark):
    rows = spark.range(200_000).select(F.lit(7).cast("long").alias("item_id"), (F.col("id") % 50_000).alias("user_id"))
    found = sketches.approx_item_reach(rows).first()
    assert found.n_rows == 200_000 and abs(found.reach_estimate - 50_000) <= 0.03 * 50_000
