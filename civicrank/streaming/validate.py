"""Continuous validation of arriving engagement rows.

``start_validation`` runs a Structured Streaming query over a folder of
arriving Parquet files.  Each micro-batch is validated with the batch rules
(``flagged`` flags of the input gate) and written by ``foreachBatch``:

* clean rows -> ``<out>/clean``, one copy of each value row across the whole
  stream: a key already stored by an earlier micro-batch is a duplicate even
  if it arrives months later;
* every dropped row with its reasons -> ``<out>/quarantine``;
* the distinct value rows seen -> ``<out>/keys``, by period of their event time.

All three are partitioned by the micro-batch id and written with dynamic
partition overwrite, and a micro-batch only compares against keys of
*earlier* micro-batches in the periods that it has events of.  When the query restarts from its checkpoint and
replays an unfinished micro-batch, it rewrites exactly that batch's
partitions, so no row is lost or doubled.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicrank.config import Params
from civicrank.functions.columns import rating_as_long
from civicrank.operators import quality
from civicrank.operators.quality import KEY
from civicrank.streaming.seen_keys import earlier, remember

RATINGS_STREAM_SCHEMA = "user_id long, item_id long, rating string, timestamp long, received_at timestamp"

def _write_partition(df: DataFrame, path: str) -> None:
    """Store a micro-batch's rows in as few files as their size allows: a stream that reads them takes a number of files at a time."""
    df.hint("rebalance").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch_id").parquet(path)


def validate_micro_batch(batch: DataFrame, batch_id: int, catalogue: DataFrame, out: str,
                         params: Params = Params()) -> None:
    """Validate one micro-batch and write its clean, quarantined and key rows."""
    rows = batch.withColumn("_rid", F.monotonically_increasing_id()).persist()
    groups = quality.flagged_groups(rows, catalogue, params, with_first_row=True)
    name = f"{batch_id:012d}"  # so that names sort as the batches do
    seen = earlier(rows, os.path.join(out, "keys"), name)
    if seen is not None:
        seen = seen.withColumn("_seen", F.lit(True))
        cond = [groups[c].eqNullSafe(seen[c]) for c in KEY]
        groups = groups.join(seen, cond, "left").select(groups["*"], F.col("_seen"))
    else:
        groups = groups.withColumn("_seen", F.lit(None).cast("boolean"))
    groups = groups.withColumn("_seen", F.coalesce("_seen", F.lit(False))).persist()

    bid = F.lit(int(batch_id)).cast("long").alias("batch_id")
    clean = groups.where(F.col("valid") & ~F.col("_seen")).select(
        "user_id", "item_id", rating_as_long("rating").alias("rating"), "timestamp", bid)
    _write_partition(clean, os.path.join(out, "clean"))

    g = groups.select(*[F.col(c).alias(f"g_{c}") for c in KEY], "first_rid", "missing",
                      "bad_rating", "bad_ts", "orphan", "valid", "_seen", "n")
    needed = g.where(~F.col("valid") | F.col("_seen") | (F.col("n") > 1))
    j = rows.join(needed, [rows[c].eqNullSafe(needed[f"g_{c}"]) for c in KEY], "inner")
    dup = F.col("_seen") | (F.col("_rid") != F.col("first_rid"))
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("missing"), F.lit(quality.REASON_MISSING)),
        F.when(F.col("bad_rating"), F.lit(quality.REASON_RATING)),
        F.when(F.col("bad_ts"), F.lit(quality.REASON_TIMESTAMP)),
        F.when(F.col("orphan"), F.lit(quality.REASON_ORPHAN)),
        F.when(dup, F.lit(quality.REASON_DUPLICATE)),
    )))
    rejected = j.select("user_id", "item_id", "rating", "timestamp", "received_at",
                        reasons.alias("reasons"), bid).where(F.size("reasons") > 0)
    _write_partition(rejected, os.path.join(out, "quarantine"))

    remember(groups.where(~F.col("_seen")), os.path.join(out, "keys"), name)
    groups.unpersist()
    rows.unpersist()


def start_validation(spark: SparkSession, landing: str, catalogue: DataFrame, out: str,
                     checkpoint: str, params: Params = Params(), files_per_batch: int = 1,
                     available_now: bool = True) -> StreamingQuery:
    """Start the validation stream over Parquet files arriving in ``landing``."""
    stream = (spark.readStream.schema(RATINGS_STREAM_SCHEMA)
              .option("maxFilesPerTrigger", files_per_batch).parquet(landing))
    writer = (stream.writeStream
              .foreachBatch(lambda df, bid: validate_micro_batch(df, bid, catalogue, out, params))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_clean(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "clean")).select("user_id", "item_id", "rating", "timestamp")


def read_quarantine(spark: SparkSession, out: str) -> DataFrame:
    return spark.read.parquet(os.path.join(out, "quarantine")).drop("batch_id")
