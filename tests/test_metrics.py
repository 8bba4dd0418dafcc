"""Ranking metrics against plain definitions, over random slates."""

from __future__ import annotations

import itertools
import math
import random

import numpy as np
import pytest

from civicrank.operators import evaluation

BATCH = "spring"
CUTS = [1, 3, 7]


@pytest.fixture(scope="module")
def lists():
    """Slates of uneven length, some with a program twice, and held-out programs; user 0 has no slate."""
    draw = random.Random(11)
    slates = {user: [draw.randrange(100, 118) for _ in range(draw.randrange(1, 9))] for user in range(1, 40)}
    truth = {user: set(draw.sample(range(100, 118), draw.randrange(1, 6))) for user in range(40)}
    return slates, truth


def expected(slate: list[int], wanted: set[int], k: int) -> tuple[float, ...]:
    hits = [item in wanted for item in slate[:k]]
    gains = sum(1 / math.log2(place + 2) for place, hit in enumerate(hits) if hit)
    ideal = sum(1 / math.log2(place + 2) for place in range(min(k, len(wanted))))
    precisions = [sum(hits[:place + 1]) / (place + 1) for place, hit in enumerate(hits) if hit]
    return sum(hits) / k, sum(hits) / len(wanted), sum(precisions) / min(k, len(wanted)), gains / ideal


def frames(spark, lists):
    slates, truth = lists
    return (spark.createDataFrame([(BATCH, u, item, place + 1) for u, items in slates.items() for place, item in enumerate(items)],
                                  "batch_id string, user_id long, item_id long, rank int"),
            spark.createDataFrame([(u, item) for u, items in truth.items() for item in items], "user_id long, item_id long"))


def test_metrics_of_every_user_and_cut_off(spark, lists):
    slates, truth = lists
    rows = evaluation.per_user_metrics(*frames(spark, lists), CUTS, [BATCH]).collect()
    assert len(rows) == len(truth) * len(CUTS)
    for row in rows:
        want = expected(slates.get(row.user_id, []), truth[row.user_id], row.k)
        assert (row.precision, row.recall, row.ap, row.ndcg) == pytest.approx(want, abs=1e-6)


def test_coverage_counts_programs_in_any_list(spark, lists):
    slates, _ = frames(spark, lists)
    train = spark.createDataFrame([(1, item) for item in range(100, 160)], "user_id long, item_id long")
    seen = {item for items in lists[0].values() for item in items[:10]}
    assert evaluation.catalogue_coverage(slates, train, 10).first().coverage == pytest.approx(len(seen) / 60, abs=1e-6)


def test_vector_diversity_equals_pairwise_cosines(spark):
    rng = np.random.default_rng(4)
    vectors = {i: rng.normal(size=5) * (i % 7 > 0) for i in range(30)}
    slates = {u: rng.choice(40, size=rng.integers(1, 14)).tolist() for u in range(25)}
    rows = [("b", u, item, rank) for u, items in slates.items() for rank, item in enumerate(items, 1)]
    got = {r.user_id: r.diversity for r in evaluation.vector_diversity(
        spark.createDataFrame(rows, "batch_id string, user_id long, item_id long, rank int"),
        spark.createDataFrame([(i, v.tolist()) for i, v in vectors.items()], "item_id long, factors array<double>")).collect()}
    for user, items in slates.items():
        kept = [vectors[i] for i in items[:10] if i in vectors]
        cosines = [a @ b / max(np.linalg.norm(a) * np.linalg.norm(b), 1e-300) for a, b in itertools.combinations(kept, 2)]
        assert got[user] == pytest.approx(1 - np.mean(cosines) if cosines else 0.0, abs=1e-9)


def test_vector_diversity_in_several_blocks(spark, monkeypatch):
    from civicrank.operators import user_blocks
    rows = [("a" if u % 2 else "b", u, (u * 7 + rank * 3) % 20, rank) for u in range(30) for rank in range(1, 11)]
    slates = spark.createDataFrame(rows, "batch_id string, user_id long, item_id long, rank int")
    vectors = spark.createDataFrame([(i, [1.0, float(i), float(i % 3)]) for i in range(18)], "item_id long, factors array<double>")
    whole = {(r.batch_id, r.user_id): r.diversity for r in evaluation.vector_diversity(slates, vectors).collect()}
    monkeypatch.setattr(user_blocks, "BLOCK_CELLS", 50)
    cut = {(r.batch_id, r.user_id): r.diversity for r in evaluation.vector_diversity(slates, vectors).collect()}
    assert len(whole) == 30 and cut == pytest.approx(whole, abs=1e-12)
