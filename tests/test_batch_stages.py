"""Registrations, refused batches, timed runs and parameter search on small made-up tables."""

from __future__ import annotations

import datetime as dt
import random

import pytest

from civicrank.config import Params
from civicrank.operators import lineage
from civicrank.sources.sinks import write_table

P = Params(as_of=dt.datetime(2025, 1, 1, tzinfo=dt.timezone.utc), min_rows=10, n_factors=4)


@pytest.fixture(scope="module")
def tables(spark, tmp_path_factory):
    """A log of 40 residents and 12 programs in two categories."""
    root = str(tmp_path_factory.mktemp("tables"))
    draw = random.Random(8)
    at = dt.datetime(2024, 12, 1)
    ratings = [(u, i, str(draw.randrange(1, 6)), 1_700_000_000 + 86400 * draw.randrange(300), at)
               for u in range(40) for i in draw.sample(range(12), draw.randrange(2, 10))]
    flags = lambda i: [int(p == 1 + i % 2) for p in range(19)]
    write_table(spark.createDataFrame(ratings, "user_id long, item_id long, rating string, timestamp long, received_at timestamp"),
                f"{root}/ratings.parquet")
    write_table(spark.createDataFrame([(i, f"Program {i}", "01-Jan-2024", "", "", flags(i)) for i in range(12)],
                                      "item_id long, title string, start_date string, end_date string, info_url string, "
                                      "genre_flags array<int>"), f"{root}/catalogue.parquet")
    write_table(spark.createDataFrame([(i, "unknown" if i == 0 else f"Kind {i}") for i in range(19)], "position int, name string"),
                f"{root}/genres.parquet")
    return root


def test_repeated_registration_leaves_one_row(spark, tmp_path):
    store = str(tmp_path)
    for metric in (0.1, 0.2):
        lineage.register_model(spark, store, "v1", {"revision": "abc1234", "metrics": {"ndcg_at_k": metric}})
    lineage.register_model(spark, store, "v1", {"revision": "abc1234"}, registration="second run")
    rows = lineage.registered_runs(spark, store).collect()
    assert sorted((r.version, r.metrics and r.metrics.ndcg_at_k) for r in rows if r.metrics) == [("v1", 0.2)] and len(rows) == 2
