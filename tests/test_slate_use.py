"""Serving from published slates, reranking without position bias, similar programs and released rows, on made-up rows."""

from __future__ import annotations

import math
import random
from datetime import datetime, timezone

import numpy as np

from civicrank.config import Params
from civicrank.operators import position_bias, quarantine
from civicrank.plans import jobs

EVENTS = "batch_id string, user_id long, item_id long, rank int, action string, occurred_at timestamp"
SLATES = "batch_id string, user_id long, item_id long, rank int, generated_at timestamp"


def day(n: int) -> datetime:
    return datetime(2026, 7, n, tzinfo=timezone.utc)


def log_loss(rows) -> float:
    return -sum(math.log(p if opened else 1 - p) for p, opened in rows) / len(rows)


def test_good_program_from_below_comes_first(spark):
    draw = random.Random(4)
    # Program 1 stood on top and program 2 at the bottom, though residents like 2 better.
    events = []
    for user in range(3000):
        for rank, item, share in ((1, 1, 0.2), (2, 3, 0.2), (3, 2, 0.2), (1, 4, 0.4), (3, 5, 0.05)):
            place = (f"a{item}", user, item, rank)
            events.append((*place, "shown", day(1)))
            if draw.random() < share:
                events.append((*place, "opened", day(1)))
    events += [("b", 1, 1, 1, "shown", day(9)), (None, 1, 1, 1, "opened", day(1)), *events[:50]]
    slates = [("b", 7, item, rank, day(8)) for rank, item in enumerate((1, 3, 2, 99), 1)] + [("a1", 7, 1, 1, day(1))]
    slates = spark.createDataFrame(slates, SLATES)
    found = {row.item_id: row for row in position_bias.rerank_latest_batch(slates, spark.createDataFrame(events, EVENTS)).collect()}
    assert len(found) == 4 and found[2].new_rank == 1 and found[2].p_first > found[1].p_first
    assert found[1].p_open == found[1].p_first and sorted(row.new_rank for row in found.values()) == [1, 2, 3, 4]
    untrained = position_bias.rerank_latest_batch(slates, spark.createDataFrame([], EVENTS)).collect()
    assert [(row.rank, row.new_rank, row.p_open) for row in sorted(untrained, key=lambda r: r.rank)] == [(n, n, 0.5) for n in range(1, 5)]


def test_chances_predict_the_latest_batch(spark, sf_small):
    from civicrank.sources.tables import Tables

    tables = Tables(spark, sf_small)
    latest = max(row.batch_id for row in tables.published_slates.select("batch_id").distinct().collect())
    scored = jobs.rerank_latest_batch(spark, sf_small)
    shown = position_bias.opening_examples(tables.slate_events)
    earlier = {row["rank"]: row.share for row in shown.where(shown.batch_id != latest).groupBy("rank").agg(
        {"opened": "count"}).join(shown.where((shown.batch_id != latest) & shown.opened).groupBy("rank").count(), "rank").selectExpr(
        "rank", "count / `count(opened)` AS share").collect()}
    rows = shown.where(shown.batch_id == latest).drop("item_id").join(scored, ["user_id", "rank"]).collect()
    assert len(rows) > 500 and all(0 < row.p_open < 1 and 0 < row.p_first < 1 for row in rows)
    assert log_loss([(row.p_open, row.opened) for row in rows]) <= 1.02 * log_loss([(earlier[row["rank"]], row.opened) for row in rows])


def test_released_rows_leave_the_quarantine_once(spark, tmp_path):
    params = Params(as_of=day(1))
    at = 1_700_000_000
    rows = [(1, 1, "4", at), (1, 1, "4", at), (1, 2, "5", at), (1, 2, "5", at), (1, 2, "3", at + 5), (2, 2, "9", at), (2, 3, "2", at), (None, 2, "2", at)]
    ratings = spark.createDataFrame([(*row, day(1)) for row in rows],
                                    "user_id long, item_id long, rating string, timestamp long, received_at timestamp")
    catalogue = lambda *ids: spark.createDataFrame([(i,) for i in ids], "item_id long")
    standard, held = quarantine.first_check(ratings, catalogue(1), str(tmp_path / "0"), params)
    assert standard.count() == 1 and held.count() == 7
    for run in ("1", "2"):
        standard, held = quarantine.release(standard, held, catalogue(1, 2), str(tmp_path / run), params)
        assert sorted(map(tuple, standard.collect())) == [(1, 1, 4, at, 1, 0), (1, 2, 5, at + 5, 2, 2)]
        assert sorted((row.item_id, sorted(row.reasons)) for row in held.collect()) == [
            (1, ["duplicate"]), (2, ["duplicate"]), (2, ["invalid_rating"]), (2, ["missing_identifier"]), (3, ["orphan_item"])]
