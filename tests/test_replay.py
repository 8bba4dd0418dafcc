"""Past states of the inputs, the choice between two models, and streamed features against batch ones."""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import functions as F

from civicrank.operators import features
from civicrank.plans import jobs
from civicrank.plans.context import Inputs
from civicrank.streaming import resident_features

from table_comparison import assert_same_rows, rows_spark

MAY, JUNE = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (5, 6))


def test_streamed_features_equal_batch_features_after_a_restart(spark, sf_tiny, tmp_path):
    x = Inputs(spark, sf_tiny, jobs.P)
    landing, out, checkpoint = (str(tmp_path / name) for name in ("landing", "features", "checkpoint"))
    half = F.col("user_id").isNull() | (F.col("timestamp") % 2 == 0)
    # Late rows come second, with some of the first ones sent again.
    for rows in (x.ratings.where(half), x.ratings.where(~half | (F.col("timestamp") % 6 == 0))):
        rows.repartition(2).write.mode("append").parquet(landing)
        resident_features.start_resident_features(spark, landing, x.items, out, checkpoint, jobs.P).awaitTermination()
    columns = ["user_id", "n_interactions", "avg_rating", "last_ts", "category_breadth", "preferred_category"]
    batch = features.user_features(x.standard, x.items, features.feature_state(x.standard, x.items), jobs.P)
    found = resident_features.read_resident_features(spark, out, jobs.P)
    assert_same_rows(rows_spark(found.select(*columns)), rows_spark(batch.select(*columns)))
    assert found.where("cold != (n_interactions < 3)").isEmpty() and os.path.isdir(checkpoint)
