"""Input checks over a log of club visits with several defects at once."""

from __future__ import annotations

import pytest
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators import quality
from civicrank.sources.sinks import read_json_report

MARCH = 1_709_280_000
YEAR_2100 = 4_102_444_800
SCHEMA = "user_id long, item_id long, rating string, timestamp long, received_at timestamp"

#: Made-up rows with what is wrong about each.
VISITS = [
    ((70, 501, "3", MARCH), []),
    ((70, 502, " 2.0 ", MARCH + 60), []),
    ((71, 501, "4.9", MARCH + 120), []),
    ((71, 501, "4.9", MARCH + 120), ["duplicate"]),
    ((72, None, "1", MARCH + 180), ["missing_identifier", "orphan_item"]),
    ((None, 503, "1", MARCH + 240), ["missing_identifier"]),
    ((73, 502, "5.01", MARCH + 300), ["invalid_rating"]),
    ((73, 502, "two", MARCH + 360), ["invalid_rating"]),
    ((74, 999, None, MARCH + 420), ["invalid_rating", "orphan_item"]),
    ((75, 503, "5", YEAR_2100), ["invalid_timestamp"]),
    ((76, 503, "5", 0), ["invalid_timestamp"]),
    ((77, 503, "1", MARCH + 480), []),
]
EXPECTED = {"missing_identifiers": 2, "invalid_interaction_values": 3, "invalid_timestamps": 2,
            "reference_integrity": 2, "duplicate_records": 1}


@pytest.fixture()
def visits(spark):
    return spark.createDataFrame([(*row, None) for row, _ in VISITS], SCHEMA)


@pytest.fixture()
def programs(spark):
    return spark.createDataFrame([(501,), (502,), (503,), (504,)], "item_id long")


def test_each_check_counts_its_own_defects(spark, visits, programs):
    reports = [quality.check_missing_ids(visits), quality.check_ratings(visits), quality.check_timestamps(visits),
               quality.check_orphans(visits, programs), quality.check_duplicates(visits)]
    found = {row.name: (row.n_violations, row.n_total) for report in reports for row in report.collect()}
    assert found == {name: (count, len(VISITS)) for name, count in EXPECTED.items()}


def test_clean_and_rejected_rows_make_up_the_log(visits, programs):
    clean = sorted(tuple(r) for r in quality.clean_interactions(visits, programs).select(
        "user_id", "item_id", "rating").collect())
    assert clean == [(70, 501, 3), (70, 502, 2), (71, 501, 4), (77, 503, 1)]
    rejected = quality.rejected_interactions(visits, programs).collect()
    reasons = sorted(tuple(reason) for _, reason in VISITS if reason)
    assert sorted(tuple(r.reasons) for r in rejected) == [tuple(sorted(r)) for r in reasons]


@pytest.mark.parametrize("rows, passed", [(200, True), (199, False)])
def test_threshold_compares_the_exact_share(spark, rows, passed):
    # 1 of 199 is above 0.005 by less than the report's rounding can hide at larger sizes.
    log = spark.range(rows).select(F.when(F.col("id") > 0, F.col("id")).alias("user_id"), F.lit(1).alias("item_id"))
    assert quality.check_missing_ids(log, 1 / 200).first().passed is passed


def test_schema_and_volume(spark, visits):
    assert quality.check_schema(spark, visits).first().passed
    assert not quality.check_schema(spark, visits.drop("timestamp", "item_id")).first().passed
    assert quality.check_min_rows(visits, 12).first().passed
    assert quality.check_min_rows(visits, 15).first().n_violations == 3


def test_gate_refuses_after_writing_its_report(spark, visits, programs, tmp_path):
    with pytest.raises(quality.DataQualityError, match="reference_integrity"):
        quality.run_input_quality(spark, visits, programs, Params(min_rows=5), report_dir=str(tmp_path))
    report = read_json_report(spark, str(tmp_path / "data_quality_input.json"))
    assert (report["rows_in"], report["rows_out"], report["passed"]) == (12, 4, False)


def test_rows_of_today_are_valid_by_default(spark):
    now = spark.createDataFrame([(1, 1)], "user_id long, item_id long").withColumn("timestamp", F.unix_timestamp())
    assert quality.check_timestamps(now).first().n_violations == 0


def test_first_valid_receipts_skip_invalid_rows(spark, programs):
    rows = spark.createDataFrame([(1, 501, "9", MARCH, "2024-03-01"), (1, 501, "3", MARCH, "2024-03-05"),
                                  (1, 502, "3", MARCH, "2024-03-04"), (2, 999, "3", MARCH, "2024-03-01")],
                                 "user_id long, item_id long, rating string, timestamp long, day string")
    found = quality.first_valid_receipts(rows.withColumn("received_at", F.to_timestamp("day")), programs).collect()
    assert [(r.user_id, r.first_received.day) for r in found] == [(1, 4)]
