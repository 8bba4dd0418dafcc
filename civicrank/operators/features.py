"""Features fitted on train rows: recency, confidence, content and profiles.

Global statistics (latest train time, largest train score, category
vocabulary) form a one-row ``feature_state`` frame that is attached to the
large frames by a broadcast join on a constant key.  The plan stays lazy, and
Spark computes the shared train rows once for both sides (exchange reuse)
instead of running a separate job for the scalars.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.functions.columns import recency
from civicrank.operators.frames import join_single_rows


def attach(df: DataFrame, one_row: DataFrame) -> DataFrame:
    """Add the columns of a one-row frame to every row of ``df``."""
    return df.withColumn("_one", F.lit(1)).join(
        F.broadcast(one_row.withColumn("_one", F.lit(1))), "_one").drop("_one")


def train_stats(train: DataFrame) -> DataFrame:
    """One row: distinct users and items, latest time, largest score."""
    return train.agg(
        F.count_distinct("user_id").alias("n_users"),
        F.count_distinct("item_id").alias("n_items"),
        F.max("timestamp").cast("double").alias("reference_ts"),
        F.max("rating").cast("double").alias("max_rating"),
    )


def category_vocabulary(items: DataFrame) -> DataFrame:
    """One row: sorted distinct categories of the whole catalogue (binary order)."""
    return items.agg(F.sort_array(F.collect_set("category")).alias("categories"))


def feature_state(train: DataFrame, items: DataFrame) -> DataFrame:
    """The fitted state: sizes, reference time and vocabulary (one row)."""
    return join_single_rows(train_stats(train), category_vocabulary(items)).select(
        F.col("n_users").cast("long"), F.col("n_items").cast("long"),
        "reference_ts", "categories", "max_rating",
    )


def recency_weights(train: DataFrame, state: DataFrame, params: Params = Params()) -> DataFrame:
    """Per train row: 0.5 ^ (age in days / half-life), age from the latest train time."""
    t = attach(train, state.select("reference_ts"))
    return t.select("user_id", "item_id",
                    recency("timestamp", "reference_ts", params.half_life_days).alias("recency"))


def confidence_matrix(train: DataFrame, state: DataFrame, params: Params = Params()) -> DataFrame:
    """Implicit-feedback confidence of each train cell, in (1, 2].

    ``1 + alpha * (0.5 * rating / max_rating + 0.5 * recency)``; the score is
    left unscaled when the largest train score is not positive.
    """
    t = attach(train, state.select("reference_ts", "max_rating"))
    rec = recency("timestamp", "reference_ts", params.half_life_days)
    scaled = F.when(F.col("max_rating") > 0, F.col("rating") / F.col("max_rating")).otherwise(
        F.col("rating").cast("double"))
    conf = F.lit(1.0) + F.lit(params.alpha) * (F.lit(0.5) * scaled + F.lit(0.5) * rec)
    return t.select("user_id", "item_id", conf.alias("confidence"))


def one_hot(category_col: str, vocab_col: str = "categories"):
    return F.transform(F.col(vocab_col), lambda c: F.when(c == F.col(category_col), F.lit(1.0)).otherwise(F.lit(0.0)))


def item_content(train: DataFrame, items: DataFrame, state: DataFrame) -> DataFrame:
    """One-hot category vector for every program with train rows."""
    train_items = train.select("item_id").distinct()
    t = train_items.join(items.select("item_id", "category"), "item_id", "left")
    t = attach(t, state.select("categories"))
    return t.select("item_id", "category", one_hot("category").alias("content"))


def user_features(train: DataFrame, items: DataFrame, state: DataFrame,
                  params: Params = Params()) -> DataFrame:
    """Activity, taste and recency of each train user.

    Train rows hold each program of a user once, so counts serve as distinct
    counts.  ``preferred_category`` is the category of most of the user's
    train rows, ties to the smallest name.
    """
    t = train.join(items.select("item_id", "category"), "item_id", "left")
    per_category = t.groupBy("user_id", "category").agg(
        F.count(F.lit(1)).alias("n"), F.sum("rating").alias("total"), F.max("timestamp").alias("last"))
    agg = per_category.groupBy("user_id").agg(
        F.sum("n").alias("n_interactions"), F.sum("n").alias("n_unique_items"),
        (F.sum("total") / F.sum("n")).alias("avg_rating"), F.max("last").alias("last_ts"),
        F.count("category").alias("category_breadth"),
        F.min(F.when(F.col("category").isNotNull(), F.struct(-F.col("n"), "category")))["category"].alias("preferred_category"),
    )
    a = attach(agg, state.select("reference_ts"))
    days = (F.col("reference_ts") - F.col("last_ts")) / F.lit(86400.0)
    return a.select(
        "user_id", F.col("n_interactions").cast("long"), F.col("n_unique_items").cast("long"),
        F.col("avg_rating").cast("double"), F.col("last_ts").cast("long"),
        F.col("category_breadth").cast("long"), days.alias("days_since_last"),
        F.pow(F.lit(0.5), F.greatest(F.lit(0.0), days) / F.lit(params.half_life_days)).alias("recency_weight"),
        "preferred_category",
    )


def item_features(train: DataFrame, items: DataFrame) -> DataFrame:
    """Reach, volume and mean score of every catalogue program; zeros if unseen."""
    per_item = train.groupBy("item_id").agg(
        F.count(F.lit(1)).alias("popularity"),  # a user has one row per program
        F.count(F.lit(1)).alias("n_interactions"),
        F.avg("rating").alias("avg_rating"),
    )
    j = items.join(per_item, "item_id", "left")
    return j.select(
        "item_id", "item_name", "category",
        F.coalesce("popularity", F.lit(0)).cast("long").alias("popularity"),
        F.coalesce("n_interactions", F.lit(0)).cast("long").alias("n_interactions"),
        F.coalesce("avg_rating", F.lit(0.0)).cast("double").alias("avg_rating"),
    )


def user_preference(users: DataFrame, state: DataFrame) -> DataFrame:
    """One-hot of each user's preferred category; all zeros if not in the vocabulary."""
    u = attach(users.select("user_id", "preferred_category"), state.select("categories"))
    return u.select("user_id", one_hot("preferred_category").alias("preference"))


def popularity_scores(confidence: DataFrame) -> DataFrame:
    """Total confidence of each train program relative to the largest total."""
    per_item = confidence.groupBy("item_id").agg(F.sum("confidence").alias("pop_sum"))
    top = per_item.agg(F.max("pop_sum").alias("_max"))
    j = attach(per_item, top)
    score = F.when(F.col("_max") > 0, F.col("pop_sum") / F.col("_max")).otherwise(F.lit(0.0))
    return j.select("item_id", "pop_sum", score.alias("pop_score"))


# DuckDB statements giving the same rows as the operators above; ``{train}``
# is a statement producing the train rows and ``{items}`` one producing
# catalogue_items.  Used to test the operators.
FEATURE_STATE_SQL = """
SELECT count(DISTINCT user_id)::BIGINT AS n_users, count(DISTINCT item_id)::BIGINT AS n_items,
       max("timestamp")::DOUBLE AS reference_ts,
       (SELECT list_sort(list(DISTINCT category)) FROM ({items})) AS categories
FROM ({train})
"""

RECENCY_SQL = """
WITH t AS ({train}), s AS (SELECT max("timestamp")::DOUBLE AS ref FROM t)
SELECT user_id, item_id, pow(0.5, greatest(0.0, (ref - "timestamp") / 86400.0) / 90.0) AS recency
FROM t, s
"""

CONFIDENCE_SQL = """
WITH t AS ({train}), s AS (SELECT max("timestamp")::DOUBLE AS ref, max(rating)::DOUBLE AS mr FROM t)
SELECT user_id, item_id,
       1.0 + 1.0 * (0.5 * CASE WHEN mr > 0 THEN rating / mr ELSE rating::DOUBLE END
                    + 0.5 * pow(0.5, greatest(0.0, (ref - "timestamp") / 86400.0) / 90.0)) AS confidence
FROM t, s
"""

ITEM_CONTENT_SQL = """
WITH i AS ({items}), v AS (SELECT list_sort(list(DISTINCT category)) AS cats FROM i)
SELECT t.item_id, i.category, list_transform(v.cats, lambda c: CASE WHEN c = i.category THEN 1.0 ELSE 0.0 END)
FROM (SELECT DISTINCT item_id FROM ({train})) t LEFT JOIN i USING (item_id), v
"""

USER_FEATURES_SQL = """
WITH t AS (SELECT tr.*, i.category FROM ({train}) tr LEFT JOIN ({items}) i USING (item_id)),
ref AS (SELECT max("timestamp")::DOUBLE AS r FROM t),
cc AS (SELECT user_id, category, count(*) AS c FROM t WHERE category IS NOT NULL GROUP BY ALL),
pref AS (SELECT user_id, category FROM (
   SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY c DESC, category ASC) AS rn FROM cc) WHERE rn = 1),
a AS (SELECT user_id, count(*) AS n, count(DISTINCT item_id) AS nu, avg(rating) AS ar, max("timestamp") AS lt,
             count(DISTINCT category) AS cb FROM t GROUP BY user_id)
SELECT a.user_id, n::BIGINT, nu::BIGINT, ar::DOUBLE, lt::BIGINT, cb::BIGINT,
       (ref.r - lt) / 86400.0 AS d, pow(0.5, greatest(0.0, (ref.r - lt) / 86400.0) / 90.0),
       pref.category
FROM a CROSS JOIN ref LEFT JOIN pref USING (user_id)
"""

ITEM_FEATURES_SQL = """
WITH p AS (SELECT item_id, count(DISTINCT user_id) AS pu, count(*) AS n, avg(rating) AS ar
           FROM ({train}) GROUP BY item_id)
SELECT i.item_id, i.item_name, i.category, coalesce(pu, 0)::BIGINT, coalesce(n, 0)::BIGINT,
       coalesce(ar, 0.0)::DOUBLE
FROM ({items}) i LEFT JOIN p USING (item_id)
"""

POPULARITY_SQL = """
WITH c AS ({confidence}), p AS (SELECT item_id, sum(confidence) AS s FROM c GROUP BY item_id),
m AS (SELECT max(s) AS mx FROM p)
SELECT item_id, s, CASE WHEN mx > 0 THEN s / mx ELSE 0.0 END FROM p, m
"""
