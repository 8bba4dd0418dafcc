"""Small DataFrame building blocks used across the operators.

* ``join_single_rows`` combines global aggregates (one row each).
* ``dense_index`` numbers rows 0..n-1 in a total order without moving the
  whole table into one task: rows are range-partitioned and sorted, each
  partition counts its rows, and the tiny per-partition offsets are
  broadcast back.
* ``bounded_broadcast`` broadcasts a side only after checking its row count,
  and otherwise leaves the join to Spark's shuffle strategies.
* ``collect_bounded`` brings a small result to the driver, refusing if it is
  larger than its declared bound.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

# Rows of a side that may be broadcast after a count check.
BROADCAST_MAX_ROWS = 2_000_000


class TooLargeError(RuntimeError):
    """A result that must stay small on the driver exceeded its bound."""


def join_single_rows(*frames: DataFrame) -> DataFrame:
    """Put several one-row aggregates side by side (equi-join on a constant)."""
    out = frames[0].withColumn("_one", F.lit(1))
    for f in frames[1:]:
        out = out.join(F.broadcast(f.withColumn("_one", F.lit(1))), "_one")
    return out.drop("_one")


def collect_bounded(df: DataFrame, max_rows: int, what: str = "result") -> list:
    """Collect at most ``max_rows`` rows; raise instead of flooding the driver."""
    rows = df.limit(max_rows + 1).collect()
    if len(rows) > max_rows:
        raise TooLargeError(f"{what} has more than {max_rows} rows")
    return rows


def bounded_broadcast(df: DataFrame, max_rows: int = BROADCAST_MAX_ROWS,
                      n_rows: int | None = None) -> DataFrame:
    """Broadcast ``df`` when its (known or counted) size is within the bound.

    Beyond the bound the frame is returned unchanged and Spark plans a
    shuffle join, with adaptive execution splitting any skewed partition.
    """
    if n_rows is None:
        n_rows = df.limit(max_rows + 1).count()
    return F.broadcast(df) if n_rows <= max_rows else df


def _pinned(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the checkpoint folder.

    The numbering helpers read one range-partitioned frame twice (per-run
    counts, then the rows).  Column pruning gives each read its own
    exchange, and each exchange samples its own range bounds from rows whose
    order is not fixed, so the two reads could disagree on partition ids.
    A reliable checkpoint computes the frame once; later reads, including
    recomputation after a lost executor, see the same rows.
    """
    from civicrank.sources.sinks import scratch_root
    scratch_root(df.sparkSession)
    return df.checkpoint(eager=True)


def dense_index(df: DataFrame, order_cols: list, index_col: str = "idx",
                num_partitions: int | None = None) -> DataFrame:
    """Add a 0-based position in ``order_cols`` order (ties broken arbitrarily).

    Sorting is distributed: ``repartitionByRange`` splits the key range,
    each partition is sorted locally and numbered by
    ``monotonically_increasing_id`` (partition id in the upper bits, row number
    in the lower 33 bits).  Partition row counts, one row per partition, are
    turned into offsets and broadcast back.  The numbered partitions are
    checkpointed once (see ``_pinned``).
    """
    spark = df.sparkSession
    if num_partitions is None:
        num_partitions = int(spark.conf.get("spark.sql.shuffle.partitions"))
    ranged = df.repartitionByRange(num_partitions, *order_cols).sortWithinPartitions(*order_cols)
    tagged = _pinned(ranged.select(
        "*",
        F.spark_partition_id().alias("_part"),
        F.monotonically_increasing_id().alias("_mono"),
    )).withColumn("_local", F.col("_mono") - F.shiftleft(F.col("_part").cast("long"), 33))
    counts = tagged.groupBy("_part").agg(F.count(F.lit(1)).alias("_cnt"))
    offsets = counts.select(
        "_part",
        (F.sum("_cnt").over(Window.orderBy("_part").rowsBetween(Window.unboundedPreceding, -1)))
        .alias("_off"),
    ).select("_part", F.coalesce("_off", F.lit(0)).cast("long").alias("_off"))
    out = tagged.join(F.broadcast(offsets), "_part")
    return out.withColumn(index_col, F.col("_off") + F.col("_local")).drop("_part", "_mono", "_local", "_off")
