"""Products of the confidence matrix with item vectors, in blocks of users.

A block holds all cells of its users and receives the vector of each item they
have once, however many of them have it.  A join of cells and vectors would
move one vector for every cell instead.  Blocks hold a bounded number of cells,
so their number grows with the matrix and no task has to hold it whole.
"""

from __future__ import annotations

import math
from collections.abc import Callable
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.session import ship_library

#: Cells that a block of users has on average at most while there are up to ``FEW_BLOCKS`` of them.
BLOCK_CELLS = 1_000_000
#: From here on blocks grow first, to ``GROWTH`` times the cells: each receives nearly all vectors, so more blocks would move more.
FEW_BLOCKS = 6
GROWTH = 16
#: Cells whose vectors are weighted together.
STEP = 1024


def matrix(column: pa.Array) -> np.ndarray:
    """A column of equally long lists as a matrix."""
    return column.flatten().to_numpy(zero_copy_only=False).reshape(len(column), -1 if len(column) else 0)


def lists(rows: np.ndarray) -> pa.Array:
    """The rows of a matrix as a column of lists."""
    ends = np.arange(len(rows) + 1, dtype=np.int32) * rows.shape[1]
    return pa.ListArray.from_arrays(pa.array(ends), pa.array(rows.ravel()))


def _whole(table: pa.Table, name: str) -> pa.Array:
    chunks = table[name].chunks
    return pa.concat_arrays(chunks) if chunks else pa.array([], table.schema.field(name).type)


@dataclass
class Block:
    """The cells of some users, by user, and the vectors of their items; cells of items without a vector are left out."""

    users: pa.Array
    items: pa.Array
    vectors: np.ndarray
    row: np.ndarray         # place of each cell's user and item, and its confidence
    column: np.ndarray
    values: np.ndarray
    rows: pa.Table

    @classmethod
    def of(cls, rows: pa.Table, vectors: pa.Table) -> Block:
        cells, ids = _whole(rows, "items"), vectors["item_id"].to_numpy()
        row = np.repeat(np.arange(len(cells), dtype=np.int32), cells.value_lengths().to_numpy(zero_copy_only=False))
        wanted, order = cells.flatten().to_numpy(zero_copy_only=False), np.argsort(ids)
        column = np.searchsorted(ids, wanted, sorter=order)
        known = column < len(ids)
        column[known] = order[column[known]]
        known[known] = ids[column[known]] == wanted[known]
        values = _whole(rows, "confidences").flatten().to_numpy(zero_copy_only=False)
        return cls(_whole(rows, "user_id"), _whole(vectors, "item_id"), matrix(_whole(vectors, "factors")),
                   row[known], column[known].astype(np.int32), values[known], rows)

    def user_sums(self) -> np.ndarray:
        """For each user the sum of its confidences times the vectors of its items."""
        return _sums(self.vectors, self.column, self.values, self.row, len(self.users))

    def item_sums(self, vectors: np.ndarray) -> np.ndarray:
        """For each item the sum of its confidences times the given vectors of its users."""
        order = np.argsort(self.column, kind="stable")
        return _sums(vectors, self.row[order], self.values[order], self.column[order], len(self.items))


def _sums(vectors: np.ndarray, which: np.ndarray, weights: np.ndarray, group: np.ndarray, n: int) -> np.ndarray:
    """For each of ``n`` groups the weighted sum of the chosen vectors; ``group`` ascends."""
    out = np.zeros((n, vectors.shape[1]))
    for low in range(0, len(which), STEP):
        part = slice(low, low + STEP)
        starts = np.flatnonzero(np.diff(group[part], prepend=-1))
        out[group[part][starts]] += np.add.reduceat(vectors[which[part]] * weights[part, None], starts, axis=0)
    return out


def packed_users(confidence: DataFrame) -> DataFrame:
    """``(block, user_id, items, confidences)``: all cells of a user in one row, which the catalogue bounds."""
    full = confidence.count() / BLOCK_CELLS
    n_blocks = max(1, min(math.ceil(full), FEW_BLOCKS), math.ceil(full / GROWTH))
    return confidence.where("user_id IS NOT NULL AND item_id IS NOT NULL").groupBy("user_id").agg(
        F.collect_list(F.struct("item_id", "confidence")).alias("cells")).select(
        F.pmod(F.xxhash64("user_id"), F.lit(n_blocks)).alias("block"), "user_id",
        F.col("cells.item_id").alias("items"), F.col("cells.confidence").alias("confidences"))


def item_places(users: DataFrame) -> DataFrame:
    """``(item_id, blocks)``: the blocks whose users have the item."""
    return users.select("block", F.explode("items").alias("item_id")).groupBy("item_id").agg(F.collect_set("block").alias("blocks"))


def by_block(users: DataFrame, places: DataFrame, vectors: DataFrame, work: Callable[[Block], pa.Table], schema: str) -> DataFrame:
    """The rows that ``work`` gives for each block of ``packed_users`` and the vectors (``item_id, factors``) of its items."""
    sent = vectors.select("item_id", "factors").join(places, "item_id").select(F.explode("blocks").alias("block"), "item_id", "factors")

    def run(rows: pa.Table, found: pa.Table) -> pa.Table:
        return work(Block.of(rows, found))

    ship_library(users.sparkSession)
    return users.groupBy("block").cogroup(sent.groupBy("block")).applyInArrow(run, schema)


def user_products(block: Block) -> pa.Table:
    """``A V`` for the users of a block that have an item with a vector."""
    reached = np.unique(block.row)
    return pa.table({"user_id": block.users.take(pa.array(reached)), "factors": lists(block.user_sums()[reached])})


def item_products(block: Block) -> pa.Table:
    """The block's share of ``A^T A V``."""
    return pa.table({"item_id": block.items, "factors": lists(block.item_sums(block.user_sums()))})


def fitted_values(block: Block) -> pa.Table:
    """The product of user and item vector at every cell; the users' rows bring their own vectors."""
    own = matrix(_whole(block.rows, "factors"))
    fitted = np.empty(len(block.values))
    for low in range(0, len(fitted), STEP):
        part = slice(low, low + STEP)
        fitted[part] = np.einsum("ij,ij->i", own[block.row[part]], block.vectors[block.column[part]])
    return pa.table({"user_id": block.users.take(pa.array(block.row)), "item_id": block.items.take(pa.array(block.column)),
                     "confidence": block.values, "fitted": fitted})


def slate_lengths(block: Block) -> pa.Table:
    """For each slate how many vectors it has, how many are not zero, and the squared length of the sum of their unit vectors."""
    norms = np.linalg.norm(block.vectors, axis=1)
    block.vectors = block.vectors / np.where(norms > 0, norms, 1.0)[:, None]
    n, filled = (np.bincount(row, minlength=len(block.users)) for row in (block.row, block.row[norms[block.column] > 0]))
    return pa.table({"user_id": block.users, "n": n, "filled": filled, "square": (block.user_sums() ** 2).sum(axis=1)})
