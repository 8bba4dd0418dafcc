"""Truncated SVD, subspace iteration and factor top-N against NumPy."""

from __future__ import annotations

import numpy as np
import pyarrow as pa
import pytest

from civicrank.operators import factors


def planted(seed=7, users=60, items=25, groups=3):
    """Users drawing mostly from their own block of items, confidences in (1, 2]."""
    rng = np.random.default_rng(seed)
    a = np.zeros((users, items))
    for u in range(users):
        g = u % groups
        block = np.arange(items)[np.arange(items) % groups == g]
        picks = rng.choice(block, size=min(len(block), 5), replace=False)
        extra = rng.choice(items, size=2, replace=False)
        for i in np.concatenate([picks, extra]):
            a[u, i] = 1.0 + rng.random()
    return a


def to_frame(spark, a, user_base=1000, item_base=50):
    rows = [(user_base + int(u), item_base + int(i), float(a[u, i])) for u, i in zip(*np.nonzero(a))]
    return spark.createDataFrame(rows, "user_id long, item_id long, confidence double")


@pytest.fixture(params=["exact", "iterated"])
def limit(request, monkeypatch):
    """Every fit once through the Gramian and once with vectors spread over the tasks."""
    if request.param == "iterated":
        monkeypatch.setattr(factors, "GRAMIAN_MAX_ITEMS", 1)


def test_reconstruction_matches_numpy(spark, limit):
    a = planted()
    conf = to_frame(spark, a)
    fit = factors.fit_factors(conf, n_factors=6)
    cells = factors.fitted_cells(conf, fit, factors.user_factors(conf, fit))
    u, s, vt = np.linalg.svd(a, full_matrices=False)
    v = vt[:6].T
    want = a @ v @ v.T
    got = {(r.user_id - 1000, r.item_id - 50): r.fitted for r in cells.collect()}
    assert len(got) == np.count_nonzero(a)
    scale = np.abs(want).max()
    for (uu, ii), val in got.items():
        assert abs(val - want[uu, ii]) <= (1e-8 if factors.GRAMIAN_MAX_ITEMS > 1 else 1e-4) * scale
    assert np.allclose(fit.sigma, s[:6], rtol=1e-9)


def test_explained_variance_matches_numpy(spark, limit):
    a = planted(seed=3)
    conf = to_frame(spark, a)
    fit = factors.fit_factors(conf, n_factors=5)
    got = factors.explained_variance(factors.user_factors(conf, fit), conf, fit.k).collect()[0].explained
    _, _, vt = np.linalg.svd(a, full_matrices=False)
    av = a @ vt[:5].T
    want = av.var(axis=0).sum() / a.var(axis=0).sum()
    assert got == pytest.approx(want, rel=1e-9 if factors.GRAMIAN_MAX_ITEMS > 1 else 1e-5)


def test_subspace_iteration_bounds(spark):
    a = planted(seed=11, users=80, items=30)
    fit, passes = factors.subspace_iteration(to_frame(spark, a), n_factors=8, max_passes=20, seed=1)
    true = np.linalg.svd(a, compute_uv=False)[:8]
    assert passes <= 20
    assert np.all(fit.sigma <= true * 1.000001)
    assert (fit.sigma ** 2).sum() >= 0.99 * (true ** 2).sum()


def test_subspace_iteration_on_repeated_and_few_items(spark):
    a = planted(seed=5, users=40, items=12)
    a = np.hstack((a, a[:, :4]))  # a matrix of rank 12, solved in the space of all 16 items
    fit, passes = factors.subspace_iteration(to_frame(spark, a), n_factors=14)
    true = np.linalg.svd(a, compute_uv=False)[:14]
    assert passes == 1 and np.allclose(fit.sigma[:12], true[:12], rtol=1e-9) and (fit.sigma[12:] < 1e-6).all()
    vectors = np.array([r.factors for r in fit.items.collect()])
    assert np.allclose(vectors.T @ vectors, np.eye(14), atol=1e-8)


def test_singular_values_close_together_settle_before_the_last_pass(spark):
    rng = np.random.default_rng(2)
    a = rng.random((300, 200)) * (rng.random((300, 200)) < 0.1)
    fit, passes = factors.subspace_iteration(to_frame(spark, a), n_factors=10)
    _, s, vt = np.linalg.svd(a, full_matrices=False)
    assert passes < 20 and np.allclose(fit.sigma, s[:10], rtol=1e-8)
    vectors = np.zeros((200, 10))
    for r in fit.items.collect():
        vectors[r.item_id - 50] = r.factors
    assert np.allclose(vectors @ vectors.T, vt[:10].T @ vt[:10], atol=1e-3)


def test_rank_below_two_is_an_error(spark, limit):
    conf = spark.createDataFrame([(1, 1, 1.5), (1, 2, 1.2)], "user_id long, item_id long, confidence double")
    with pytest.raises(factors.SvdError):
        factors.fit_factors(conf, n_factors=4)


@pytest.mark.parametrize("bound", [factors.BROADCAST_MAX_BYTES, 100])
def test_top_n_by_factors_matches_brute_force(spark, bound):
    # bound=100 bytes forces the blocked product: 3 items per block, 4 user buckets
    rng = np.random.default_rng(5)
    u = rng.normal(size=(12, 3))
    v = rng.normal(size=(9, 3))
    v[4] = v[2]  # an exact tie between programs 2 and 4
    users = spark.createDataFrame([(i, u[i].tolist()) for i in range(12)], "user_id long, factors array<double>")
    items = spark.createDataFrame([(100 + j, v[j].tolist()) for j in range(9)], "item_id long, factors array<double>")
    seen = spark.createDataFrame([(0, 100), (0, 101), (3, 108)], "user_id long, item_id long")
    from civicrank.operators.ranking import ranking_order, top_n_per_group
    cands = factors.top_n_by_factors(users, items, 4, seen=seen, max_broadcast_bytes=bound)
    got = top_n_per_group(cands, ["user_id"], 4, ranking_order())
    got = {(r.user_id, r.rank): r.item_id for r in got.collect()}
    seen_set = {(0, 100), (0, 101), (3, 108)}
    for i in range(12):
        scores = u[i] @ v.T
        cand = [(-round(float(scores[j]), 9), 100 + j) for j in range(9) if (i, 100 + j) not in seen_set]
        for rank, (_, item) in enumerate(sorted(cand)[:4], start=1):
            assert got[(i, rank)] == item


@pytest.mark.parametrize("bound", [factors.BROADCAST_MAX_BYTES, 64])
def test_top_n_by_factors_odd_users(spark, bound):
    # User 1 has no factors (scores 0 everywhere), user 2 has seen every program,
    # user 3 has seen nothing; bound=64 bytes forces the blocked product.
    v = {10: [1.0, 0.0], 11: [0.5, 0.5], 12: [0.0, 1.0]}
    users = spark.createDataFrame([(1, None), (2, [1.0, 1.0]), (3, [2.0, -1.0])],
                                  "user_id long, factors array<double>")
    items = spark.createDataFrame(list(v.items()), "item_id long, factors array<double>")
    seen = spark.createDataFrame([(2, i) for i in v] + [(1, 12)], "user_id long, item_id long")
    from civicrank.operators.ranking import ranking_order, top_n_per_group
    cands = factors.top_n_by_factors(users, items, 2, seen=seen, max_broadcast_bytes=bound)
    got = {(r.user_id, r.rank): (r.item_id, r.score)
           for r in top_n_per_group(cands, ["user_id"], 2, ranking_order()).collect()}
    assert got == {(1, 1): (10, 0.0), (1, 2): (11, 0.0), (3, 1): (10, 2.0), (3, 2): (11, 0.5)}


def test_search_skips_short_vectors_and_loses_nothing(monkeypatch):
    monkeypatch.setattr(factors, "ITEM_BLOCK", 50)
    rng = np.random.default_rng(9)
    v = rng.normal(size=(2000, 8)) / np.arange(1, 2001)[:, None]
    v[1500] = v[3]
    ids = rng.permutation(2000)
    u = rng.normal(size=(30, 8))
    seen = [rng.choice(2000, 5).tolist() if i % 3 else None for i in range(30)]
    row, item, score, products = factors.best_items(
        pa.array(u.tolist(), pa.list_(pa.float64())), pa.array(seen, pa.list_(pa.int64())), factors.ItemsByNorm.of(ids, v), 10)
    for i in range(30):
        scores = {int(ids[j]): s for j, s in enumerate(v @ u[i]) if ids[j] not in (seen[i] or [])}
        last = sorted(scores.values())[-10]
        assert set(item[row == i].tolist()) == {j for j, s in scores.items() if s >= last - factors.TIE}
        assert np.allclose(score[row == i], [scores[j] for j in item[row == i].tolist()])
    assert products < 30 * 2000 / 4


def test_blocks_of_users_send_each_vector_once(spark, monkeypatch):
    from civicrank.operators import user_blocks
    a = planted(seed=3, users=90, items=20)
    conf = to_frame(spark, a)
    monkeypatch.setattr(user_blocks, "BLOCK_CELLS", 200)
    monkeypatch.setattr(user_blocks, "STEP", 7)
    monkeypatch.setattr(factors, "GRAMIAN_MAX_ITEMS", 1)
    fit = factors.fit_factors(conf, n_factors=6)
    true = np.linalg.svd(a, compute_uv=False)[:6]
    assert np.allclose(fit.sigma, true, rtol=1e-6)
    users = user_blocks.packed_users(conf)
    places = user_blocks.item_places(users).collect()
    assert users.select("block").distinct().count() == -(-np.count_nonzero(a) // 200) and max(len(p.blocks) for p in places) > 1
    # An item without a vector, and a user who has no other item, drop out.
    v = {r.item_id: np.array(r.factors) for r in fit.items.collect() if r.item_id != 50}
    more = conf.unionByName(spark.createDataFrame([(7, 50, 1.5)], conf.schema))
    fit.items = fit.items.where("item_id <> 50")
    got = {r.user_id: r.factors for r in factors.user_factors(more, fit).collect()}
    assert set(got) == {1000 + u for u in range(90)}
    for u in range(90):
        assert np.allclose(got[1000 + u], sum(a[u, i - 50] * x for i, x in v.items()))
    fit.items = fit.items.where("false")
    assert factors.user_factors(more, fit).isEmpty()
