"""Preparation: one row per resident and program, a temporal split, id maps.

``standardize`` is a single map-side-combined aggregation.  It leaves a
resident at most one row per program, so the window that ranks a resident's
rows by time never holds more rows than the catalogue has programs, however
much of the raw log one shared account wrote.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, Window
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.functions.columns import epoch_to_ntz
from civicrank.operators.frames import dense_index

STANDARD_COLUMNS = ["user_id", "item_id", "rating", "timestamp", "event_date", "interaction_count"]


def standardize(clean: DataFrame) -> DataFrame:
    """Collapse clean rows per (user, item): max score, max time, row count.

    The maximum score and the maximum time may come from different rows.
    ``event_date`` is the maximum time as zone-less UTC wall-clock time.
    """
    return (
        clean.groupBy("user_id", "item_id")
        .agg(F.max("rating").alias("rating"), F.max("timestamp").alias("timestamp"),
             F.count(F.lit(1)).alias("interaction_count"))
        .select("user_id", "item_id", "rating", "timestamp",
                epoch_to_ntz("timestamp").alias("event_date"), "interaction_count")
    )


def temporal_split(standard: DataFrame, params: Params = Params()) -> DataFrame:
    """Mark each resident's latest rows as ``test``, the rest as ``train``.

    With n rows (n >= the minimum), the row at 0-based position p in
    (timestamp, item_id) order is test when p >= floor(n * (1 - fraction)),
    computed in double precision.  Residents below the minimum stay in train.
    """
    resident = Window.partitionBy("user_id")
    ranked = standard.select(*STANDARD_COLUMNS, F.count(F.lit(1)).over(resident).alias("_n"),
                             (F.row_number().over(resident.orderBy("timestamp", "item_id")) - 1).alias("_p"))
    p, n = F.col("_p"), F.col("_n")
    cut = F.floor(n.cast("double") * F.lit(1.0 - params.test_fraction))
    is_test = (n >= params.min_interactions_for_split) & (p >= cut)
    return ranked.select(*STANDARD_COLUMNS,
                         F.when(is_test, F.lit("test")).otherwise(F.lit("train")).alias("split"))


def train_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "train").drop("split")


def test_rows(split: DataFrame) -> DataFrame:
    return split.where(F.col("split") == "test").drop("split")


def id_maps(train: DataFrame) -> DataFrame:
    """Dense 0-based index of train users and train items, ascending by id.

    Each kind is numbered by ``dense_index`` (range partitioning plus
    per-partition offsets), so no single task sees all ids.
    """
    users = train.select(F.col("user_id").alias("id")).distinct()
    items = train.select(F.col("item_id").alias("id")).distinct()
    u = dense_index(users, ["id"], "idx").select(F.lit("user").alias("kind"), "id", "idx")
    i = dense_index(items, ["id"], "idx").select(F.lit("item").alias("kind"), "id", "idx")
    return u.unionByName(i)


def ground_truth(split: DataFrame) -> DataFrame:
    """Distinct test pairs whose user and item both occur in train."""
    train = train_rows(split)
    test = test_rows(split)
    users = train.select("user_id").distinct()
    items = train.select("item_id").distinct()
    return (
        test.select("user_id", "item_id")
        .join(users, "user_id", "left_semi")
        .join(items, "item_id", "left_semi")
        .distinct()
        .select("user_id", "item_id")
    )


def require_rows(df: DataFrame, what: str) -> DataFrame:
    """Raise if ``df`` is empty (one-row probe), else return it unchanged."""
    if df.isEmpty():
        raise ValueError(f"{what} is empty")
    return df


# DuckDB statements giving the same rows as the operators above, written over
# the clean rows (``{clean}`` is a statement producing clean_interactions).
STANDARDIZE_SQL = """
SELECT user_id, item_id, max(rating) AS rating, max("timestamp") AS "timestamp",
       make_timestamp(max("timestamp") * 1000000)::TIMESTAMP AS event_date,
       count(*)::BIGINT AS interaction_count
FROM ({clean}) GROUP BY user_id, item_id
"""

TEMPORAL_SPLIT_SQL = """
WITH s AS ({standard}),
o AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY "timestamp", item_id) - 1 AS p,
             count(*) OVER (PARTITION BY user_id) AS n FROM s)
SELECT user_id, item_id, rating, "timestamp", event_date, interaction_count,
       CASE WHEN n >= 3 AND p >= floor(n::DOUBLE * 0.8) THEN 'test' ELSE 'train' END AS split
FROM o
"""

ID_MAPS_SQL = """
WITH t AS (SELECT * FROM ({split}) WHERE split = 'train')
SELECT 'user' AS kind, user_id AS id, (dense_rank() OVER (ORDER BY user_id) - 1)::BIGINT AS idx
FROM (SELECT DISTINCT user_id FROM t)
UNION ALL
SELECT 'item', item_id, (dense_rank() OVER (ORDER BY item_id) - 1)::BIGINT FROM (SELECT DISTINCT item_id FROM t)
"""

GROUND_TRUTH_SQL = """
WITH s AS ({split})
SELECT DISTINCT user_id, item_id FROM s
WHERE split = 'test'
  AND user_id IN (SELECT user_id FROM s WHERE split = 'train')
  AND item_id IN (SELECT item_id FROM s WHERE split = 'train')
"""
