"""Incremental standardization: merge arrival batches into the standard table.

A batch adds its own changes to the stored table - per pair of resident and
program the highest score, the latest time and the number of rows - and
touches nothing else.  Reading the table combines the changes of all batches,
which gives the same as an upsert in order, since maxima and sums do not
depend on it.  Changes are partitioned by batch, so repeating a batch after a
stop replaces its own changes and leaves the table as it was.

Raw value rows that earlier batches brought are remembered by the period of
their event time.  A copy carries the same event time, so a batch is compared
with the periods that it holds events of, not with the whole history.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators import quality
from civicrank.operators.catalogue import catalogue_ids
from civicrank.operators.quality import KEY
from civicrank.streaming.seen_keys import remember, remembered, unseen


def merge_batch(spark: SparkSession, store: str, batch: str, rows: DataFrame, catalogue: DataFrame,
                params: Params = Params(), known_ids: DataFrame | None = None) -> None:
    """Add the changes of one batch of raw rows to the table in ``store``; batches are named in their order."""
    groups = quality.flagged_groups(rows.select(*KEY), catalogue, params, known_ids=known_ids)
    keys = os.path.join(store, "keys")
    remember(unseen(groups, rows, keys, batch), keys, batch)
    quality.clean_from_groups(remembered(rows, keys, batch)).groupBy("user_id", "item_id").agg(
        F.max("rating").alias("rating"), F.max("timestamp").alias("timestamp"), F.count(F.lit(1)).alias("interaction_count")
    ).withColumn("batch", F.lit(batch)).write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch").parquet(os.path.join(store, "changes"))


def read_standard(spark: SparkSession, store: str) -> DataFrame:
    """The standard table after all merged batches."""
    return spark.read.parquet(os.path.join(store, "changes")).groupBy("user_id", "item_id").agg(
        F.max("rating").alias("rating"), F.max("timestamp").alias("timestamp"),
        F.sum("interaction_count").alias("interaction_count"))


def merge_in_order(spark: SparkSession, store: str, batches: list[tuple[str, DataFrame]],
                   catalogue: DataFrame, params: Params = Params()) -> DataFrame:
    """Merge ``(batch name, rows)`` pairs in name order; returns the table.

    The catalogue's distinct ids are computed once and stored in the store,
    not once per batch.
    """
    ids_path = os.path.join(store, "catalogue_ids")
    catalogue_ids(catalogue).write.mode("overwrite").parquet(ids_path)
    known_ids = spark.read.parquet(ids_path)
    for name, rows in sorted(batches, key=lambda b: b[0]):
        merge_batch(spark, store, name, rows, catalogue, params, known_ids)
    return read_standard(spark, store)
