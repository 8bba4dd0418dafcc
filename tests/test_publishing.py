"""Publishing again, refused batches, and repeats across micro-batches."""

from __future__ import annotations

import pytest

from civicrank.operators import lineage
from civicrank.plans import jobs
from civicrank.sources.sinks import read_json_report
from civicrank.streaming import validate

SLATE = ("batch_id string, user_id long, item_id long, rank int, score double, category string, "
         "model_version string, generated_at timestamp")


def test_publishing_one_batch_again_keeps_the_others(spark, tmp_path):
    rows = [(f"2026070{day}-020000", user, 9, 1, 0.5, "Chess", "m1", None) for day in (1, 2, 3) for user in (4, 5)]
    slates = spark.createDataFrame(rows, SLATE)
    runs = spark.createDataFrame([("m0", None, None)], "version string, created_at timestamp, metrics struct<ndcg_at_k:double>")
    store, copies, manifests = (str(tmp_path / name) for name in ("store", "csv", "manifests"))
    for part in (slates, slates.where("batch_id like '20260702%'")):
        lineage.publish_slates(part, store, copies)
        lineage.write_manifest(lineage.manifest_rows(part, runs), manifests)
    assert lineage.read_slate_store(spark, store).count() == 6
    assert spark.read.option("header", True).csv(copies).count() == 6
    found = {row.batch_id: row.latest for row in lineage.read_manifests(spark, manifests).collect()}
    assert found == {"20260701-020000": False, "20260702-020000": False, "20260703-020000": True}


def test_batch_with_failed_input_gate_is_not_published(spark, odd_dir, monkeypatch):
    folders = []
    real = jobs.new_run_folder
    monkeypatch.setattr(jobs, "new_run_folder", lambda *a: folders.append(real(*a)) or folders[-1])
    summary = jobs.recommend_batch_run(spark, odd_dir).first()
    report = read_json_report(spark, f"{folders[0]}/reports/data_quality_input.json")
    assert summary.published is report["passed"] is False


@pytest.mark.parametrize("prefix", ["", "file:"])
def test_row_sent_again_later_is_a_duplicate(spark, tmp_path, prefix):
    programs = spark.createDataFrame([(8,)], "item_id long")
    sent = spark.createDataFrame([(1, 8, "4", 1_700_000_000, None)], validate.RATINGS_STREAM_SCHEMA)
    out = f"{prefix}{tmp_path}/validated"
    for batch in (0, 1, 1):
        validate.validate_micro_batch(sent, batch, programs, out)
    assert validate.read_clean(spark, out).count() == 1
    assert [r.reasons for r in validate.read_quarantine(spark, out).collect()] == [["duplicate"]]


def test_unreadable_keys_fail_the_batch(spark, tmp_path):
    programs = spark.createDataFrame([(8,)], "item_id long")
    sent = spark.createDataFrame([(1, 8, "4", 1_700_000_000, None)], validate.RATINGS_STREAM_SCHEMA)
    (tmp_path / "keys" / "batch_id=0").mkdir(parents=True)
    # Deliberately not a Parquet file.
    (tmp_path / "keys" / "batch_id=0" / "part-0.parquet").write_bytes(b"broken")
    with pytest.raises(Exception, match="(?i)parquet"):
        validate.validate_micro_batch(sent, 1, programs, str(tmp_path))
