"""Distributed numbering and the temporal split on a hot resident."""

from __future__ import annotations

from civicrank.operators.frames import dense_index
from civicrank.operators.prepare import temporal_split


def test_split_of_a_hot_resident_and_of_equal_times(spark):
    # One resident holds most rows; others have one or a few rows, with equal times.
    rows = [(7, t, t // 3) for t in range(3000)] + [(g, g, 5) for g in range(100, 140)] + [(1, 2, 9), (1, 1, 9), (1, 4, 3)]
    standard = spark.createDataFrame([(u, i, 3, t, None, 1) for u, i, t in rows],
                                     "user_id long, item_id long, rating long, timestamp long, event_date timestamp_ntz, interaction_count long")
    held_out = {(r.user_id, r.item_id) for r in temporal_split(standard).where("split = 'test'").collect()}
    assert held_out == {(7, i) for i in range(2400, 3000)} | {(1, 2)}


def test_dense_index_is_a_permutation(spark):
    df = spark.createDataFrame([(i % 37, i) for i in range(500)], "a long, b long")
    got = dense_index(df, ["a", "b"], "idx", num_partitions=6).orderBy("idx").collect()
    assert [r.idx for r in got] == list(range(500))
    assert [(r.a, r.b) for r in got] == sorted((i % 37, i) for i in range(500))
