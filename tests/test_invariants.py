"""Invariants of the jobs on the smallest stored tables."""

from __future__ import annotations

import os

import pytest
from pyspark.sql import functions as F

from civicrank.functions.columns import shortest_float_text
from civicrank.operators import lineage, prepare
from civicrank.operators.frames import dense_index
from civicrank.plans import jobs
from civicrank.plans.context import Inputs


@pytest.fixture(scope="module")
def x(spark, sf_tiny):
    return Inputs(spark, sf_tiny)


def test_split_partitions_standard_rows(x):
    std = x.standard.count()
    split = x.split
    assert split.count() == std
    assert split.select("user_id", "item_id").distinct().count() == std
    per_user = split.groupBy("user_id").agg(F.count(F.lit(1)).alias("n"),
                                            F.count_if(F.col("split") == "test").alias("t"))
    assert per_user.where((F.col("n") >= 3) & (F.col("t") == 0)).count() == 0
    assert per_user.where((F.col("n") < 3) & (F.col("t") > 0)).count() == 0


def test_id_maps_have_no_gaps(spark, sf_tiny):
    ids = jobs.id_maps(spark, sf_tiny)
    for kind in ("user", "item"):
        rows = ids.where(F.col("kind") == kind).agg(F.count(F.lit(1)).alias("n"), F.max("idx").alias("m"),
                                                   F.count_distinct("idx").alias("d")).first()
        assert rows.m == rows.n - 1 == rows.d - 1


def test_dense_index_with_many_partitions(spark):
    df = spark.range(0, 1000).select((F.col("id") * 7 % 1000).alias("v"))
    out = dense_index(df, ["v"], "idx", num_partitions=13).collect()
    assert sorted((r.v, r.idx) for r in out) == [(i, i) for i in range(1000)]


def test_popularity_slates_are_unseen_and_gap_free(spark, sf_tiny, x):
    s = jobs.popularity_slates(spark, sf_tiny)
    seen = s.join(x.train.select("user_id", "item_id"), ["user_id", "item_id"], "left_semi")
    assert seen.count() == 0
    assert s.groupBy("user_id", "item_id").count().where("count > 1").count() == 0
    gaps = s.groupBy("user_id").agg(F.max("rank").alias("m"), F.count(F.lit(1)).alias("n"))
    assert gaps.where(F.col("m") != F.col("n")).count() == 0


def test_fingerprint_ignores_partitioning(x):
    a = lineage.data_fingerprint(x.confidence).first()
    b = lineage.data_fingerprint(x.confidence.repartition(7, "item_id")).first()
    assert a == b


def test_republish_keeps_each_batch_once(spark, sf_tiny, x):
    stored = jobs.republish_after_stop(spark, sf_tiny)
    cols = lineage.SLATE_COLUMNS
    assert stored.select(*cols).exceptAll(x.published.select(*cols)).count() == 0
    assert x.published.select(*cols).exceptAll(stored.select(*cols)).count() == 0


def test_ground_truth_sides_seen_in_train(x):
    t = x.truth
    assert t.join(x.train.select("user_id").distinct(), "user_id", "left_anti").count() == 0
    assert t.join(x.train.select("item_id").distinct(), "item_id", "left_anti").count() == 0


def test_save_and_load_model_round_trip(spark, x, tmp_path):
    store = str(tmp_path / "models")
    items = x.popularity.select("item_id", F.array(F.col("pop_score"), F.lit(0.1)).alias("factors"),
                                "pop_score")
    lineage.save_model(spark, store, "v1", items, None, {"revision": "abc1234"})
    back = lineage.load_model_items(spark, store)
    assert back.exceptAll(items).count() == 0 and items.exceptAll(back).count() == 0
    with pytest.raises(KeyError):
        lineage.load_model_items(spark, store, "missing")


def test_batch_run_restarts_from_a_stage(spark, sf_tiny, tmp_path):
    from civicrank.plans import pipeline
    run_dir = str(tmp_path / "run")
    first = pipeline.run(spark, sf_tiny, run_dir, "b1", raise_on_block=False, generated_at="2026-07-01T00:00:00")
    again = pipeline.run(spark, sf_tiny, run_dir, "b1", start_stage="score", raise_on_block=False,
                         generated_at="2026-07-01T00:00:00")
    assert first.summary["metrics"] == again.summary["metrics"]
    runs = lineage.registered_runs(spark, os.path.join(run_dir, "models"))
    decisions = lineage.promotion_gate(runs).collect()
    assert decisions and all(d.value == first.summary["metrics"]["ndcg_at_k"] for d in decisions)
    manifest = lineage.read_manifests(spark, os.path.join(run_dir, "publish", "manifests")).collect()
    assert [(m.batch_id, m.ndcg_at_k, m.promote) for m in manifest] == [("b1", decisions[0].value, decisions[0].promote)]
    store = os.path.join(run_dir, "publish", "slates")
    if first.summary["published"]:
        assert spark.read.parquet(store).count() == spark.read.parquet(
            os.path.join(run_dir, "slates_pending")).count()
    assert prepare.STANDARD_COLUMNS[0] == "user_id"
    with pytest.raises(FileNotFoundError):
        pipeline.run(spark, sf_tiny, str(tmp_path / "other"), "b1", start_stage="fit")


def test_metric_text_reads_back_as_the_value(spark):
    values = [0.012345678901234567, 0.00012345678901234567, 0.1, 0.25, 1.0, 0.0]
    texts = spark.createDataFrame([(v,) for v in values], "v double").select("v", shortest_float_text("v").alias("t")).collect()
    assert all(float(r.t) == r.v and len(r.t) <= len(repr(r.v)) for r in texts)
