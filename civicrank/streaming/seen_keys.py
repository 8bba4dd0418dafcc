"""Value rows that earlier batches brought, stored by the period of their event time.

Copies of a row share its event time, so a batch only reads the periods that
it holds events of: a few months, as rows arrive at most months late, however
long the history grows.  Each batch stores its own keys, and repeating a
batch replaces them.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.operators.quality import KEY
from civicrank.sources.sinks import path_exists

PERIOD_SECONDS = 31 * 86400
#: Later times (from the year 2100) are mistakes and share one period with missing and negative ones.
LAST_SECOND = 4_102_444_800
SCHEMA = "user_id long, item_id long, rating string, timestamp long, valid boolean, period int, batch string"


def _period():
    valid = F.col("timestamp").between(0, LAST_SECOND)
    return F.when(valid, F.floor(F.col("timestamp") / PERIOD_SECONDS)).otherwise(-1).cast("int")


def _stored(rows: DataFrame, store: str) -> DataFrame:
    """What is stored in the periods of ``rows``."""
    periods = [row[0] for row in rows.select(_period()).distinct().collect()]  # some 1,500 at most
    return rows.sparkSession.read.schema(SCHEMA).parquet(store).where(F.col("period").isin(periods))


def earlier(rows: DataFrame, store: str, batch: str) -> DataFrame | None:
    """Keys of batches before ``batch`` in the periods of its ``rows``; None before the first batch."""
    if not path_exists(rows.sparkSession, store):
        return None
    return _stored(rows, store).where(F.col("batch") < batch).select(*KEY)


def remembered(rows: DataFrame, store: str, batch: str) -> DataFrame:
    """The keys that ``batch`` itself stored, with their flag ``valid``, given its ``rows``."""
    return _stored(rows, store).where(F.col("batch") == batch).select(*KEY, "valid")


def unseen(groups: DataFrame, rows: DataFrame, store: str, batch: str) -> DataFrame:
    """The rows of ``groups``, made from the batch's ``rows``, whose key no earlier batch brought."""
    known = earlier(rows, store, batch)
    if known is None:
        return groups
    return groups.join(known, [groups[c].eqNullSafe(known[c]) for c in KEY], "left_anti")


def remember(groups: DataFrame, store: str, batch: str) -> None:
    """Store the keys of ``groups`` and their flag ``valid`` as those of ``batch``.

    Most events of a batch lie in one period, so rows are dealt to tasks by size, not by period.
    """
    groups.select(*KEY, "valid", _period().alias("period"), F.lit(batch).alias("batch")).hint("rebalance").write.mode("overwrite") \
        .option("partitionOverwriteMode", "dynamic").partitionBy("period", "batch").parquet(store)
