"""Truncated SVD of the confidence matrix and all-items factor scoring.

Item and user vectors are rows of DataFrames (``factors array<double>``), and
products with the confidence matrix ``A`` are taken in blocks of users
(``user_blocks``), so neither side has to fit on one machine.

* ``subspace_iteration`` - repeated ``Y = A^T A Q`` for blocks ``Q`` of about k
  columns whose rows are spread over the tasks.  What a product adds to the
  blocks before it is the next block, and the best vectors are sought in all
  blocks together (block Lanczos method; Musco and Musco, NeurIPS 2015).  Only
  inner products of columns reach the driver.
* ``exact_fit`` - for catalogues of at most ``GRAMIAN_MAX_ITEMS`` programs the
  whole of ``A^T A`` is such a small matrix itself: every partition
  accumulates it over blocks of its users' sparse rows, and one pass gives the
  exact solution.
* ``top_n_by_factors`` - finds each user's best N unseen items (plus exact
  ties) in blocks of users and items.  Items come in order of the length of
  their vectors, and blocks that cannot hold a better score are skipped.
"""

from __future__ import annotations

import math
from dataclasses import dataclass
from functools import reduce

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrank.operators.frames import TooLargeError, collect_bounded, dense_index
from civicrank.operators.user_blocks import by_block, item_places, item_products, lists, matrix, packed_users, user_products, fitted_values
from civicrank.session import ship_library
from civicrank.sources.sinks import scratch_root

# Largest item count solved through the items x items Gramian (32 MB on the driver).
GRAMIAN_MAX_ITEMS = 2000
# Largest item-side matrix broadcast to every task, in bytes.
BROADCAST_MAX_BYTES = 128 * 1024 * 1024
# Users and items multiplied together in one dense block inside a task.
USER_BLOCK = 256
ITEM_BLOCK = 1024
# Scores this close count as equal until they are ranked.
TIE = 2e-9


class SvdError(ValueError):
    """The requested factorisation is not defined for this matrix."""


# ------------------------------------------------------------ user rows

def user_rows(confidence: DataFrame, index: DataFrame) -> DataFrame:
    """One row per user: its item indices and confidences as arrays.

    A row holds at most one entry per item, so its size is bounded by the
    catalogue, not by the user's raw activity.
    """
    cells = confidence.join(index, "item_id").select("user_id", "idx", "confidence")
    return cells.groupBy("user_id").agg(
        F.sort_array(F.collect_list(F.struct(F.col("idx").cast("int").alias("i"),
                                             F.col("confidence").alias("v")))).alias("cells"))


def _blocks(batch: pa.RecordBatch):
    """Yield (user_ids, row_ptr, col_idx, values) for one Arrow batch of user rows."""
    users = batch.column("user_id").to_numpy(zero_copy_only=False)
    cells = batch.column("cells")
    offsets = cells.offsets.to_numpy()
    flat = cells.flatten()
    idx = flat.field("i").to_numpy(zero_copy_only=False).astype(np.int64)
    val = flat.field("v").to_numpy(zero_copy_only=False).astype(np.float64)
    base = offsets[0]
    for s in range(0, len(users), USER_BLOCK):
        e = min(s + USER_BLOCK, len(users))
        lo, hi = offsets[s] - base, offsets[e] - base
        ptr = offsets[s:e + 1] - offsets[s]
        yield users[s:e], ptr, idx[lo:hi], val[lo:hi]


def _dense(ptr, idx, val, n_items):
    x = np.zeros((len(ptr) - 1, n_items))
    rows = np.repeat(np.arange(len(ptr) - 1), np.diff(ptr))
    x[rows, idx] = val
    return x


def _sum_partial_rows(partials: DataFrame, width: int) -> np.ndarray:
    """Sum per-partition partial matrices (rows ``r, vals``) and collect the result."""
    zero = F.array_repeat(F.lit(0.0), width)
    summed = partials.groupBy("r").agg(
        F.aggregate(F.collect_list("vals"), zero,
                    lambda acc, v: F.zip_with(acc, v, lambda a, b: a + b)).alias("vals"))
    rows = summed.collect()
    return rows


# ------------------------------------------------------------- kernels

def _matrix_from_rows(rows, n_rows: int, width: int) -> np.ndarray:
    m = np.zeros((n_rows, width))
    for r in rows:
        m[r.r, :] = np.asarray(r.vals, dtype=np.float64)
    return m


PARTIAL_SCHEMA = T.StructType([T.StructField("r", T.IntegerType()),
                               T.StructField("vals", T.ArrayType(T.DoubleType()))])


def gramian(rows: DataFrame, n_items: int) -> tuple[np.ndarray, int]:
    """``A^T A`` (items x items) of the user rows and the number of users.

    Each partition accumulates its partial product; the user count rides
    along as an extra row, so one pass yields both.
    """
    if n_items > GRAMIAN_MAX_ITEMS:
        raise TooLargeError(f"{n_items} items exceed the exact-solve bound {GRAMIAN_MAX_ITEMS}")

    def part(batches):
        g = None
        users = 0
        for b in batches:
            for u, ptr, idx, val in _blocks(b):
                x = _dense(ptr, idx, val, n_items)
                g = x.T @ x if g is None else g + x.T @ x
                users += len(u)
        if g is None:
            return
        nz = np.flatnonzero(np.any(g != 0, axis=1))
        counts = np.zeros(n_items)
        counts[0] = users
        yield pa.RecordBatch.from_arrays(
            [pa.array(np.append(nz, -1).astype(np.int32)),
             pa.array([g[i] for i in nz] + [counts], type=pa.list_(pa.float64()))],
            names=["r", "vals"])

    ship_library(rows.sparkSession)
    partials = rows.mapInArrow(part, PARTIAL_SCHEMA)
    summed = _sum_partial_rows(partials, n_items)
    n_users = int(round(next((r.vals[0] for r in summed if r.r == -1), 0.0)))
    return _matrix_from_rows([r for r in summed if r.r >= 0], n_items, n_items), n_users


# ---------------------------------------------------------------- fits

@dataclass
class SvdFit:
    k: int
    sigma: np.ndarray           # top-k singular values, descending
    items: DataFrame            # item_id, factors: rows of the right singular vectors


def rank_for(n_users: int, n_items: int, n_factors: int) -> int:
    k = min(n_factors, min(n_users, n_items) - 1)
    if k < 2:
        raise SvdError(f"rank {k} is below 2 for a {n_users} x {n_items} matrix")
    return k


def small_catalogue(confidence: DataFrame) -> np.ndarray | None:
    """The ids of all items with cells, ascending, or None if there are more than ``GRAMIAN_MAX_ITEMS``."""
    try:
        rows = collect_bounded(confidence.select("item_id").distinct(), GRAMIAN_MAX_ITEMS, "train items")
    except TooLargeError:
        return None
    return np.sort(np.array([r.item_id for r in rows], dtype=np.int64))


def exact_fit(confidence: DataFrame, ids: np.ndarray, n_factors: int = 64) -> SvdFit:
    """Exact rank-k truncated SVD through the Gramian of the items ``ids``."""
    spark = confidence.sparkSession
    index = spark.createDataFrame([(int(i), j) for j, i in enumerate(ids)], "item_id long, idx long")
    g, n_users = gramian(user_rows(confidence, F.broadcast(index)), len(ids))
    k = rank_for(n_users, len(ids), n_factors)
    lam, vectors = _leading(g, k)
    items = spark.createDataFrame(pa.table({"item_id": ids, "factors": list(vectors)}))
    return SvdFit(k, np.sqrt(lam), items)


def _leading(symmetric: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray]:
    """The ``k`` largest eigenvalues, descending, and their eigenvectors."""
    values, vectors = np.linalg.eigh((symmetric + symmetric.T) / 2)
    return np.clip(values[::-1][:k], 0.0, None), vectors[:, ::-1][:, :k]


def _stored(df: DataFrame) -> DataFrame:
    scratch_root(df.sparkSession)
    return df.checkpoint()


def _inner_products(rows: DataFrame, columns: list[str]) -> np.ndarray:
    """``V^T V`` for the vector columns side by side: partial products per task, summed by row."""
    def part(batches):
        total = None
        for b in batches:
            if b.num_rows:
                v = np.hstack([matrix(b.column(c)) for c in columns])
                total = v.T @ v if total is None else total + v.T @ v
        if total is not None:
            yield pa.RecordBatch.from_arrays([pa.array(np.arange(len(total), dtype=np.int32)), lists(total)], ["r", "vals"])

    spark = rows.sparkSession
    ship_library(spark)
    widths = rows.select(*(F.size(c) for c in columns)).first()
    partials = rows.select(*columns).coalesce(spark.sparkContext.defaultParallelism).mapInArrow(part, PARTIAL_SCHEMA)
    return _matrix_from_rows(_sum_partial_rows(partials, sum(widths)), sum(widths), sum(widths))


def _times(rows: DataFrame, columns: list[str], small: np.ndarray, name: str = "factors", keep: str | None = None) -> DataFrame:
    """``(item_id, name)``: each row's vectors side by side times a small matrix; the column ``keep`` stays, as ``p``."""
    def part(batches):
        for b in batches:
            if b.num_rows:
                product = lists(np.hstack([matrix(b.column(c)) for c in columns]) @ small)
                yield pa.RecordBatch.from_arrays([b.column("item_id"), product, *([b.column(keep)] if keep else [])],
                                                 ["item_id", name, *(["p"] if keep else [])])

    return rows.select("item_id", *columns).mapInArrow(part, f"item_id long, {name} array<double>" + (", p array<double>" if keep else ""))


def _random_basis(items: DataFrame, width: int, seed: int) -> DataFrame:
    """A normal random vector for every item that depends on its id and ``seed`` alone."""
    def part(batches):
        for b in batches:
            drawn = [np.random.default_rng([seed, i % (1 << 64)]).standard_normal(width) for i in b.column(0).to_pylist()]
            yield pa.RecordBatch.from_arrays([b.column(0), pa.array(drawn, pa.list_(pa.float64()))], ["item_id", "factors"])

    return items.mapInArrow(part, "item_id long, factors array<double>")


def _best_in_span(squares: np.ndarray, images: np.ndarray, k: int) -> tuple[np.ndarray, np.ndarray, float]:
    """Leading Ritz values within the blocks so far, their vectors' coefficients, and the largest squared residual.

    ``squares`` holds the inner products of all columns, the next block's
    included, and ``images`` the coefficients of ``A^T A V`` in these columns.
    Blocks far apart lose their orthogonality by rounding, so nearly dependent
    directions are left out.
    """
    n = images.shape[1]
    values, vectors = np.linalg.eigh(squares[:n, :n])
    own = values > 1e-11 * values[-1]
    base = vectors[:, own] / np.sqrt(values[own])
    lam, turn = _leading(base.T @ squares[:n] @ images @ base, k)
    chosen = base @ turn
    rest = images @ chosen
    rest[:n] -= chosen * lam
    return lam, chosen, float(np.einsum("ij,ij->j", rest, squares @ rest).max())


def subspace_iteration(confidence: DataFrame, n_factors: int = 64, max_passes: int = 20, tol: float = 1e-10,
                       seed: int = 42) -> tuple[SvdFit, int]:
    """Top-k singular triplets from the blocks ``Q, A^T A Q, (A^T A)^2 Q, ...``.

    Each pass takes ``A^T (A Q)`` in blocks of users and adds up the blocks'
    shares.  Orthogonal to the last two blocks, the product becomes the next
    one.  Ritz values never exceed the true eigenvalues.  The loop stops when
    the squared residuals fall to ``tol`` of the largest squared eigenvalue or
    the blocks span all that can be reached.  Returns the fit and the number of passes.
    """
    items = confidence.select("item_id").distinct()
    sizes = confidence.agg(F.count_distinct("user_id").alias("users"), F.count_distinct("item_id").alias("items")).first()
    k = rank_for(sizes.users, sizes.items, n_factors)
    width = sizes.items if sizes.items <= k + max(10, k) else max(10, k)
    users = _stored(packed_users(confidence))
    places = _stored(item_places(users))
    drawn = _stored(_random_basis(items, width, seed))
    values, vectors = np.linalg.eigh(_inner_products(drawn, ["factors"]))
    basis = _times(drawn, ["factors"], vectors / np.sqrt(values), "q")
    blocks, images, start = [], np.zeros((width, 0)), 0
    for passes in range(1, max_passes + 1):
        shares = by_block(users, places, basis.withColumnRenamed("q", "factors"), item_products, "item_id long, factors array<double>")
        sums = [F.sum(F.get("factors", F.lit(d))).alias(f"s{d}") for d in range(width)]
        image = shares.groupBy("item_id").agg(*sums).select("item_id", F.array(*[f"s{d}" for d in range(width)]).alias("y"))
        rows = _stored(basis.join(image, "item_id"))
        blocks.append(rows.select("item_id", F.col("q").alias(f"q{passes}")))
        columns = ["p", "q", "y"] if passes > 1 else ["q", "y"]
        squares = _inner_products(rows, columns)
        n = len(squares) - width
        within = np.linalg.solve(squares[:n, :n], squares[:n, n:])
        values, vectors = np.linalg.eigh(squares[n:, n:] - squares[n:, :n] @ within)
        new = values > 1e-13 * np.trace(squares[n:, n:])
        values, vectors = values[new], vectors[:, new]
        # The product in terms of the last two blocks and the next one.
        end = start + n
        images = np.pad(images, ((0, end + len(values) - len(images)), (0, width)))
        images[start:end, -width:], images[end:, -width:] = within, np.sqrt(values)[:, None] * vectors.T
        small, turn = _leading(images[:end], end)
        settled = small[((images[end:] @ turn) ** 2).sum(axis=0) <= tol * small[0] ** 2]
        # Lost orthogonality lets settled values come up again; such copies count once.
        n_settled = np.count_nonzero(np.diff(settled, prepend=np.inf) < -1e-7 * small[0])
        turned = vectors / np.sqrt(values)
        following = _times(rows, columns, np.vstack((-within @ turned, turned)), "q", "q")
        last = passes == max_passes or not len(values)
        if last or n_settled >= k:
            found = blocks + ([following.select("item_id", F.col("q").alias("next"))] if len(values) else [])
            span = _stored(reduce(lambda a, b: a.join(b, "item_id"), found))
            lam, chosen, rest = _best_in_span(_inner_products(span, span.columns[1:]), images, k)
            if last or rest <= tol * lam[0] ** 2:
                break
        basis, start, width = following, end - width, len(values)
    return SvdFit(k, np.sqrt(lam), _stored(_times(span, span.columns[1:passes + 1], chosen))), passes


def fit_factors(confidence: DataFrame, n_factors: int = 64, seed: int = 42) -> SvdFit:
    """Truncated SVD of the confidence matrix, whatever the size of the catalogue."""
    ids = small_catalogue(confidence)
    if ids is not None:
        return exact_fit(confidence, ids, n_factors)
    return subspace_iteration(confidence, n_factors, seed=seed)[0]


# ---------------------------------------------------- factor applications

def user_factors(confidence: DataFrame, fit: SvdFit) -> DataFrame:
    """``(user_id, factors)``: rows of ``A V``."""
    users = packed_users(confidence)
    return by_block(users, item_places(users), fit.items, user_products, "user_id long, factors array<double>")


def fitted_cells(confidence: DataFrame, fit: SvdFit, users_f: DataFrame) -> DataFrame:
    """``A V V^T`` at every cell of ``A``: ``(user_id, item_id, confidence, fitted)``."""
    users = packed_users(confidence)
    return by_block(users.join(users_f.select("user_id", "factors"), "user_id"), item_places(users), fit.items, fitted_values,
                    "user_id long, item_id long, confidence double, fitted double")


def explained_variance(users_f: DataFrame, confidence: DataFrame, k: int) -> DataFrame:
    """Summed column variances of ``A V`` over summed column variances of ``A``.

    Variances are population variances over all train users, absent cells 0.
    """
    # Every user has a value in each dimension, so one pass also counts the users.
    num = users_f.select(F.posexplode("factors").alias("d", "x")).groupBy("d").agg(
        F.var_pop("x").alias("var"), F.count("x").alias("n")).agg(F.sum("var").alias("num"), F.max("n").alias("_n"))
    per_item = confidence.groupBy("item_id").agg(
        F.sum("confidence").alias("s"), F.sum(F.col("confidence") * F.col("confidence")).alias("ss"))
    sums = per_item.agg(F.sum("ss").alias("ss"), F.sum(F.col("s") * F.col("s")).alias("s2"))
    from civicrank.operators.features import attach
    j = attach(num, sums).withColumn("den", F.col("ss") / F.col("_n") - F.col("s2") / F.col("_n") / F.col("_n"))
    return j.select(F.lit(k).cast("int").alias("k"),
                    F.when(F.col("den") > 0, F.col("num") / F.col("den")).otherwise(F.lit(0.0)).alias("explained"))


@dataclass
class ItemsByNorm:
    """Item vectors in descending order of length, so that a search can stop early."""

    ids: np.ndarray
    vectors: np.ndarray
    norms: np.ndarray
    by_id: np.ndarray       # places of the items in ascending order of id

    @classmethod
    def of(cls, ids: np.ndarray, vectors: np.ndarray) -> ItemsByNorm:
        norms = np.linalg.norm(vectors, axis=1)
        order = np.argsort(-norms, kind="stable")
        return cls(ids[order], vectors[order], norms[order], np.argsort(ids[order]))

    def places(self, ids: np.ndarray) -> np.ndarray:
        """The place of each id, or -1 if there is no such item."""
        if not len(self.ids):
            return np.full(len(ids), -1)
        at = self.by_id[np.minimum(np.searchsorted(self.ids, ids, sorter=self.by_id), len(self.ids) - 1)]
        return np.where(self.ids[at] == ids, at, -1)


def best_items(factors: pa.Array, seen: pa.Array, items: ItemsByNorm, n: int) -> tuple[np.ndarray, np.ndarray, np.ndarray, int]:
    """Best ``n`` unseen items, and all that tie with the last, for each user: ``(row, item, score)`` and the products taken.

    No product exceeds the lengths of its two vectors.  Items come in blocks
    from the longest vectors down, and a user is done when the next block
    cannot reach the n-th best score so far.  A null vector scores 0.
    """
    users = np.zeros((len(factors), items.vectors.shape[1]))
    given = factors.is_valid().to_numpy(zero_copy_only=False)
    users[given] = matrix(factors.drop_null()) if given.any() else 0.0
    lengths = pc.fill_null(pc.list_value_length(seen), 0).to_numpy(zero_copy_only=False)
    masked = items.places(seen.flatten().to_numpy(zero_copy_only=False)) if lengths.any() else np.zeros(0, np.int64)
    masked_row = np.repeat(np.arange(len(users)), lengths)
    reach = np.linalg.norm(users, axis=1) * (1 + 1e-12)
    best = np.full((len(users), n), -np.inf)
    found, products = [], 0
    for low in range(0, len(items.ids), ITEM_BLOCK):
        open_rows = np.flatnonzero(reach * items.norms[low] >= best.min(axis=1) - TIE)
        if not len(open_rows):
            break
        scores = users[open_rows] @ items.vectors[low:low + ITEM_BLOCK].T
        products += scores.size
        place = np.full(len(users), -1)
        place[open_rows] = np.arange(len(open_rows))
        here = (masked >= low) & (masked < low + ITEM_BLOCK) & (place[masked_row] >= 0)
        scores[place[masked_row[here]], masked[here] - low] = -np.inf
        both = np.concatenate((best[open_rows], scores), axis=1)
        best[open_rows] = np.partition(both, both.shape[1] - n, axis=1)[:, both.shape[1] - n:]
        row, item = np.nonzero((scores >= best[open_rows].min(axis=1)[:, None] - TIE) & (scores > -np.inf))
        found.append((open_rows[row], low + item, scores[row, item]))
    row, item, score = (np.concatenate(part) for part in zip(*found)) if found else (np.zeros(0, int), np.zeros(0, int), np.zeros(0))
    stays = score >= best.min(axis=1)[row] - TIE
    return row[stays], items.ids[item[stays]], score[stays], products


def _search(batch: pa.RecordBatch, items: ItemsByNorm, n: int):
    for start in range(0, batch.num_rows, USER_BLOCK):
        part = batch.slice(start, USER_BLOCK)
        row, item, score, _ = best_items(part.column("factors"), part.column("seen"), items, n)
        yield pa.RecordBatch.from_arrays([part.column("user_id").take(pa.array(row)), pa.array(item, pa.int64()), pa.array(score)],
                                         ["user_id", "item_id", "score"])


def top_n_by_factors(users: DataFrame, item_factors: DataFrame, n: int,
                     seen: DataFrame | None = None,
                     max_broadcast_bytes: int = BROADCAST_MAX_BYTES) -> DataFrame:
    """Candidates for each user's best ``n`` items by dot product.

    ``users`` has ``user_id, factors``; ``item_factors`` has ``item_id,
    factors``.  Each user's ``seen`` items are masked, and every item scoring
    at least the n-th best minus 2e-9 is kept, so exact ties survive for the
    final ordering in Spark.  Returns ``user_id, item_id, score``
    (candidates, not yet ranked).

    When the item matrix fits ``max_broadcast_bytes`` it is broadcast and
    every task multiplies blocks of its users against it.  Beyond the bound
    the product is blocked on both sides (see ``_top_n_blocked``).
    """
    size = item_factors.agg(F.count(F.lit(1)).alias("n"),
                            F.max(F.size("factors")).alias("k")).first()
    n_items, k = int(size.n), int(size.k or 0)
    u = users.select("user_id", "factors")
    if seen is not None:
        s = seen.groupBy("user_id").agg(F.collect_list("item_id").alias("seen"))
        u = u.join(s, "user_id", "left")
    else:
        u = u.withColumn("seen", F.lit(None).cast("array<bigint>"))
    if n_items * (k + 1) * 8 > max_broadcast_bytes:
        return _top_n_blocked(u, item_factors, n, n_items, k, max_broadcast_bytes)

    spark = users.sparkSession
    rows = item_factors.select("item_id", "factors").toArrow().combine_chunks()
    shared = spark.sparkContext.broadcast(_items_of(rows, k))
    ship_library(spark)
    return u.mapInArrow(lambda batches: (found for b in batches for found in _search(b, shared.value, n)),
                        "user_id long, item_id long, score double")


def _items_of(rows: pa.Table, k: int) -> ItemsByNorm:
    vectors = pa.concat_arrays(rows["factors"].chunks) if len(rows) else pa.array([], pa.list_(pa.float64()))
    return ItemsByNorm.of(rows["item_id"].to_numpy(), matrix(vectors) if len(rows) else np.zeros((0, k)))


def _top_n_blocked(u: DataFrame, item_factors: DataFrame, n: int, n_items: int, k: int,
                   block_bytes: int) -> DataFrame:
    """Factor top-N without a broadcast: a blocked product over a cogroup.

    Items are cut into ``B`` blocks of at most ``block_bytes`` (by dense
    index) and users into ``S`` hash buckets of about the same size.  Each
    user row is sent to its bucket in every item block and each item row to
    its block in every user bucket, so the cogroup on (block, bucket) meets
    every user with every item exactly once while no group holds more than
    one user bucket and one item block.  Each group keeps its users' best
    ``n`` (plus ties); the caller's top-N per user merges the ``B`` lists.
    Shuffle volume is users x B + items x S, both chosen from the sizes.
    """
    row_bytes = (k + 1) * 8
    per_block = max(1, block_bytes // row_bytes)
    n_blocks = max(1, math.ceil(n_items / per_block))
    n_buckets = max(1, math.ceil(u.count() * row_bytes / block_bytes))

    items = dense_index(item_factors.select("item_id", "factors"), ["item_id"], "_idx")
    items = items.select("item_id", "factors", F.floor(F.col("_idx") / F.lit(per_block)).cast("int").alias("_blk"),
                         F.explode(F.sequence(F.lit(0), F.lit(n_buckets - 1))).alias("_bkt"))
    users_b = u.select("user_id", "factors", "seen",
                       F.pmod(F.xxhash64("user_id"), F.lit(n_buckets)).cast("int").alias("_bkt"),
                       F.explode(F.sequence(F.lit(0), F.lit(n_blocks - 1))).alias("_blk"))

    def block(left: pa.Table, right: pa.Table) -> pa.Table:
        ranked = _items_of(right, k)
        return pa.Table.from_batches(
            [found for b in left.combine_chunks().to_batches() for found in _search(b, ranked, n)],
            pa.schema([("user_id", pa.int64()), ("item_id", pa.int64()), ("score", pa.float64())]))

    ship_library(u.sparkSession)
    return (users_b.groupBy("_blk", "_bkt")
            .cogroup(items.groupBy("_blk", "_bkt"))
            .applyInArrow(block, "user_id long, item_id long, score double"))
