"""Daily counts stream: late rows, a restart from the checkpoint, the lateness bound."""

from __future__ import annotations

import os

import pytest

from civicrank.streaming import daily_counts as dc
from table_comparison import rows_spark

SCHEMA = "user_id long, item_id long, rating long, timestamp long, batch_id long"
DAY = 86400
T0 = 1_700_000_000  # 2023-11-14 22:13:20 UTC


def drop(spark, folder, name, rows):
    spark.createDataFrame(rows, SCHEMA).coalesce(1).write.parquet(os.path.join(folder, name))


def run(spark, folder, lateness):
    q = dc.start_daily_counts(spark, os.path.join(folder, "in", "*"), os.path.join(folder, "out"),
                              os.path.join(folder, "ck"), files_per_batch=1,
                              allowed_lateness_days=lateness)
    q.awaitTermination()
    return q


@pytest.mark.parametrize("lateness", [None, 30])
def test_late_rows_and_restart(spark, tmp_path, lateness):
    folder = str(tmp_path)
    inbox = os.path.join(folder, "in")
    # Arrival 1: two users on one program and day, one event just before UTC midnight.
    first = [(1, 10, 5, T0, 0), (2, 10, 4, T0 + 60, 0), (1, 10, 3, T0 - (T0 % DAY) - 1, 0)]
    # Arrival 2: forty days later, plus a row twenty days late for an earlier day.
    second = [(3, 11, 5, T0 + 40 * DAY, 1), (1, 10, 2, T0 + 20 * DAY, 1), (3, 10, 1, T0 + 40 * DAY + 5, 1)]
    # Arrival 3: an on-time row and one 25 days behind the latest event time,
    # inside a 30-day bound, so it must still be counted.
    third = [(2, 11, 4, T0 + 41 * DAY, 2), (4, 10, 5, T0 + 15 * DAY, 2)]
    drop(spark, inbox, "a1", first)
    run(spark, folder, lateness)
    drop(spark, inbox, "a2", second)
    run(spark, folder, lateness)  # restart from the checkpoint
    drop(spark, inbox, "a3", third)
    q = run(spark, folder, lateness)
    if lateness is not None:
        # the bounded run keeps an event-time watermark, so old days' state is evicted
        assert any("watermark" in (p.get("eventTime") or {}) for p in q.recentProgress)

    got = rows_spark(dc.read_daily_counts(spark, os.path.join(folder, "out")))
    every = first + second + third
    want = rows_spark(dc.batch_daily_counts(spark.createDataFrame(every, SCHEMA)))
    assert got == want


RAW = "user_id long, item_id long, rating string, timestamp long, received_at timestamp"


def test_stream_validation_drops_repeats_across_arrivals(spark, tmp_path):
    import datetime as dt

    from civicrank.operators import quality
    from civicrank.streaming import validate

    folder = str(tmp_path)
    cat = spark.createDataFrame([(10,), (11,), (11,)], "item_id long")
    at = dt.datetime(2025, 1, 1, 12, 0, 0)
    # Made-up arrivals: a copy within one arrival, a row re-sent in a later arrival,
    # null ids, unparseable and out-of-range scores, a zero time, an orphan program.
    a1 = [(1, 10, "5", T0, at), (1, 10, "5", T0, at), (2, 10, " 4 ", T0 + 5, at),
          (None, 10, "3", T0, at), (3, 12, "4", T0, at), (4, 11, "five", T0, at)]
    a2 = [(1, 10, "5", T0, at + dt.timedelta(days=3)), (4, 11, "4.5", T0 + 9, at),
          (5, 11, "6", T0, at), (5, None, "2", T0, at), (6, 11, "2", 0, at), (2, 11, "1", T0, at)]
    outs = os.path.join(folder, "out")
    for name, rows in (("a1", a1), ("a2", a2)):
        spark.createDataFrame(rows, RAW).coalesce(1).write.parquet(os.path.join(folder, "in", name))
        validate.start_validation(spark, os.path.join(folder, "in", "*"), cat, outs,
                                  os.path.join(folder, "ck"), files_per_batch=1).awaitTermination()
    got = rows_spark(validate.read_clean(spark, outs))
    want = rows_spark(quality.clean_interactions(spark.createDataFrame(a1 + a2, RAW), cat))
    assert got == want
    quarantined = validate.read_quarantine(spark, outs)
    assert quarantined.count() == len(a1) + len(a2) - len(want)


def test_validated_rows_of_one_arrival_share_a_file(spark, tmp_path):
    import datetime as dt
    import glob

    from civicrank.streaming import validate

    folder = str(tmp_path)
    cat = spark.createDataFrame([(10,)], "item_id long")
    rows = [(u, 10, "4", T0 + u, dt.datetime(2025, 1, 1)) for u in range(2000)]
    spark.createDataFrame(rows, RAW).repartition(4).write.parquet(os.path.join(folder, "in", "a1"))
    out = os.path.join(folder, "out")
    validate.start_validation(spark, os.path.join(folder, "in", "*"), cat, out, os.path.join(folder, "ck"), files_per_batch=4).awaitTermination()
    assert validate.read_clean(spark, out).count() == 2000
    assert len(glob.glob(os.path.join(out, "clean", "*", "*.parquet"))) == 1


def test_keys_of_one_period_are_stored_by_several_tasks(spark, tmp_path):
    import glob

    from civicrank.streaming import seen_keys

    store, least = str(tmp_path / "keys"), "spark.sql.adaptive.coalescePartitions.minPartitionSize"
    rows = spark.range(2000).selectExpr("id AS user_id", "10L AS item_id", "'4' AS rating", f"{T0}L AS timestamp", "true AS valid")
    spark.conf.set(least, "1b")
    seen_keys.remember(rows, store, "a")
    spark.conf.unset(least)
    assert len(glob.glob(os.path.join(store, "period=*", "batch=a", "*.parquet"))) > 1
    assert seen_keys.remembered(rows, store, "a").count() == 2000
    later = rows.unionByName(rows.limit(1).withColumn("user_id", -rows.user_id - 1))
    assert [row.user_id for row in seen_keys.unseen(later, later, store, "b").collect()] == [-1]
