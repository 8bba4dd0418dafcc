"""Features of each resident, kept current while engagements arrive.

The state of a resident holds each of their programs once, with the highest
rating and the latest time.  Repeated and late rows therefore change nothing
that they shouldn't, and no row has to be remembered or waited for.  Spark keeps
the state in its state store and restores it with the checkpoint.

After every micro-batch the features of the residents it touched are written
under the batch's number; the newest row of a resident counts.  A batch that is
repeated after a stop replaces its own rows.
"""

from __future__ import annotations

import os
from collections import Counter
from collections.abc import Iterator

import pandas as pd
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql.streaming import StreamingQuery
from pyspark.sql.streaming.state import GroupState, GroupStateTimeout

from civicrank.config import Params
from civicrank.functions.columns import rating_as_long, rating_is_valid, timestamp_is_valid
from civicrank.operators.quality import missing_id
from civicrank.session import ship_library
from civicrank.streaming.validate import RATINGS_STREAM_SCHEMA

FEATURES = "user_id long, n_interactions long, avg_rating double, last_ts long, category_breadth long, preferred_category string"
STATE = "programs array<long>, ratings array<long>, times array<long>, categories array<string>"


def accepted(rows: DataFrame, items: DataFrame, params: Params = Params()) -> DataFrame:
    """Rows that pass the input rules, with their program's category; repeated ones included."""
    valid = ~missing_id() & rating_is_valid("rating", params.rating_min, params.rating_max) \
        & timestamp_is_valid("timestamp", params.timestamp_cutoff)
    return rows.where(valid).join(items.select("item_id", "category"), "item_id").select(
        "user_id", "item_id", rating_as_long("rating").alias("rating"), "timestamp", "category")


def update_resident(key: tuple, frames: Iterator[pd.DataFrame], state: GroupState) -> Iterator[pd.DataFrame]:
    """Add new rows to a resident's programs and give the features that follow."""
    known = {program: (rating, time, category) for program, rating, time, category in zip(*state.get)} if state.exists else {}
    for frame in frames:
        for program, rating, time, category in frame[["item_id", "rating", "timestamp", "category"]].itertuples(index=False):
            before = known.get(program, (rating, time, category))
            known[program] = max(before[0], rating), max(before[1], time), category
    ratings, times, categories = (list(column) for column in zip(*known.values()))
    state.update(([int(p) for p in known], [int(r) for r in ratings], [int(t) for t in times], categories))
    counts = Counter(category for category in categories if category is not None)
    preferred = min(counts, key=lambda category: (-counts[category], category.encode()), default=None)
    yield pd.DataFrame([(key[0], len(known), sum(ratings) / len(known), max(times), len(counts), preferred)],
                       columns=[column.split()[0] for column in FEATURES.split(", ")])


def start_resident_features(spark: SparkSession, landing: str, items: DataFrame, out: str, checkpoint: str,
                            params: Params = Params(), files_per_batch: int = 1, available_now: bool = True) -> StreamingQuery:
    """Start the stream over Parquet files of raw engagements arriving in ``landing``."""
    ship_library(spark)
    stream = spark.readStream.schema(RATINGS_STREAM_SCHEMA).option("maxFilesPerTrigger", files_per_batch).parquet(landing)
    features = accepted(stream, items, params).groupBy("user_id").applyInPandasWithState(
        update_resident, FEATURES, STATE, "update", GroupStateTimeout.NoTimeout)

    def store(batch: DataFrame, number: int) -> None:
        batch.withColumn("batch_id", F.lit(number).cast("long")).write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").partitionBy("batch_id").parquet(out)

    writer = features.writeStream.outputMode("update").foreachBatch(store).option("checkpointLocation", checkpoint)
    return (writer.trigger(availableNow=True) if available_now else writer).start()


def read_resident_features(spark: SparkSession, out: str, params: Params = Params()) -> DataFrame:
    """The current features of every resident; ``cold``: too few programs for scoring by factors."""
    rows = spark.read.schema(f"{FEATURES}, batch_id long").parquet(out)
    columns = [c for c in rows.columns if c not in ("user_id", "batch_id")]
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("latest"))
    return latest.select("user_id", "latest.*").withColumn("cold", F.col("n_interactions") < params.cold_start_min)
