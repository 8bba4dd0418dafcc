"""Running daily engagement counts per program, with late rows.

The stream reads the validated clean rows (the output folder of
``validate``) and keeps Spark's own streaming state of event counts per
(program, UTC day, resident).  Each micro-batch emits the updated state rows
(update mode) and ``foreachBatch`` stores them partitioned by micro-batch
id, so a replay after a restart rewrites the same partition.  The daily
table is the latest state of every key, summed per (program, day): events
add up and every resident with a state row is one distinct resident.

Late rows must never be dropped.  With ``allowed_lateness_days`` unset no
watermark is set and state for every day is kept.  When the feed promises a
bound on lateness, pass a larger value: counts are then kept per one-day
event-time window under a watermark of that many days, and Spark evicts the
state of days older than the watermark, so state stays proportional to the
days inside the bound instead of growing with the whole history.  Rows are
read in arrival order, so the watermark (latest event time of earlier
micro-batches minus the bound) never passes a row that is later than the
bound.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery

from civicrank.functions.columns import utc_date_of_epoch

CLEAN_SCHEMA = "user_id long, item_id long, rating long, timestamp long, batch_id long"


def _store_updates(df: DataFrame, batch_id: int, out: str) -> None:
    df.withColumn("batch_id", F.lit(int(batch_id)).cast("long")).write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)


def start_daily_counts(spark: SparkSession, clean_dir: str, out: str, checkpoint: str,
                       files_per_batch: int = 1, available_now: bool = True,
                       allowed_lateness_days: int | None = None) -> StreamingQuery:
    stream = (spark.readStream.schema(CLEAN_SCHEMA).option("maxFilesPerTrigger", files_per_batch)
              .parquet(clean_dir))
    if allowed_lateness_days is None:
        counts = (stream.select("item_id", utc_date_of_epoch("timestamp").alias("day"), "user_id")
                  .groupBy("item_id", "day", "user_id").agg(F.count(F.lit(1)).alias("n")))
    else:
        # One-day windows start at UTC midnight (windows align to the epoch).
        ev = stream.select("item_id", "user_id", F.timestamp_seconds("timestamp").alias("event_ts")) \
            .withWatermark("event_ts", f"{int(allowed_lateness_days)} days")
        counts = (ev.groupBy("item_id", F.window("event_ts", "1 day").alias("w"), "user_id")
                  .agg(F.count(F.lit(1)).alias("n"))
                  .select("item_id", utc_date_of_epoch(F.unix_seconds(F.col("w.start"))).alias("day"),
                          "user_id", "n"))
    writer = (counts.writeStream.outputMode("update")
              .foreachBatch(lambda df, bid: _store_updates(df, bid, out))
              .option("checkpointLocation", checkpoint))
    writer = writer.trigger(availableNow=True) if available_now else writer
    return writer.start()


def read_daily_counts(spark: SparkSession, out: str) -> DataFrame:
    """Latest state per (program, day, resident), summed per (program, day)."""
    updates = spark.read.parquet(out)
    latest = updates.groupBy("item_id", "day", "user_id").agg(F.max_by("n", "batch_id").alias("n"))
    return latest.groupBy("item_id", "day").agg(
        F.sum("n").alias("n_events"), F.count(F.lit(1)).alias("n_users"),
    ).select("item_id", "day", F.col("n_events").cast("long"), F.col("n_users").cast("long"))


def batch_daily_counts(clean: DataFrame) -> DataFrame:
    """The same table computed in one batch aggregation."""
    return clean.select("item_id", utc_date_of_epoch("timestamp").alias("day"), "user_id") \
        .groupBy("item_id", "day").agg(F.count(F.lit(1)).alias("n_events"),
                                       F.count_distinct("user_id").alias("n_users")) \
        .select("item_id", "day", F.col("n_events").cast("long"), F.col("n_users").cast("long"))

