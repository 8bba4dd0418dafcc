"""Top-N selection: global popularity lists and unseen top-N slates per user.

Per-group top-N uses ``row_number() <= N`` over a window; Spark plans it
with ``WindowGroupLimit``, which keeps only the best N rows of each group in
every partition *before* the shuffle, so a very active user never moves more
than N rows per partition.

Popularity slates avoid scoring every (user, program) pair: a user who has
seen h programs finds its N best unseen programs among the N + h best
programs overall.  Each user therefore expands to at most N + h candidates
(linear in train rows), which are anti-joined with the user's history.
"""

from __future__ import annotations

from pyspark import StorageLevel
from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicrank.functions.columns import score_order
from civicrank.operators.catalogue import UNKNOWN
from civicrank.operators.frames import bounded_broadcast, dense_index


def ranking_order(score: str = "score", item: str = "item_id") -> list[Column]:
    """Descending score (ties within 1e-9 equal), then ascending item id."""
    return [score_order(score).desc(), F.col(item).asc()]


def top_n_per_group(df: DataFrame, group_cols: list[str], n: int | Column,
                    order: list[Column], rank_col: str = "rank") -> DataFrame:
    """Best ``n`` rows of each group, ranked from 1 (``n`` may be a column)."""
    w = Window.partitionBy(*group_cols).orderBy(*order)
    r = df.withColumn(rank_col, F.row_number().over(w))
    return r.where(F.col(rank_col) <= n)


def with_category(df: DataFrame, items: DataFrame) -> DataFrame:
    """Add the program's category, 'unknown' when it is not in the catalogue."""
    j = df.join(items.select("item_id", F.col("category").alias("_cat")), "item_id", "left")
    return j.withColumn("category", F.coalesce("_cat", F.lit(UNKNOWN))).drop("_cat")


def popular_top_k(pop: DataFrame, items: DataFrame, k: int = 10) -> DataFrame:
    """The ``k`` programs with the highest ``pop_score``, ranked from 1.

    ``orderBy(...).limit(k)`` becomes a per-partition top-k followed by a
    merge of k rows per partition.
    """
    top = pop.select("item_id", F.col("pop_score").alias("score")) \
        .orderBy(*ranking_order()).limit(k)
    ranked = top.withColumn("rank", F.row_number().over(Window.orderBy(*ranking_order())))
    out = with_category(ranked, items)
    return out.select(F.col("rank").cast("int"), "item_id", F.round("score", 6).alias("score"), "category")


def global_rank(scores: DataFrame, score_col: str = "score", group_col: str | None = None) -> DataFrame:
    """0-based position ``gr`` of every program in ranking order (within its group).

    Positions come from ``dense_index`` over (group, ranking order), so no
    task sorts a whole group; a group's positions are shifted by its first
    position, found by a combined aggregation.
    """
    keyed = scores.withColumn("_key", score_order(score_col))
    order = ([F.col(group_col).asc()] if group_col else []) + [F.col("_key").desc(), F.col("item_id").asc()]
    ranked = dense_index(keyed, order, "gr").drop("_key")
    if group_col is None:
        return ranked.persist(StorageLevel.MEMORY_AND_DISK)
    starts = ranked.groupBy(group_col).agg(F.min("gr").alias("_start"), F.count(F.lit(1)).alias("_n_items"))
    out = ranked.join(starts, group_col).withColumn("gr", F.col("gr") - F.col("_start")).drop("_start")
    # One row per program (and group); read by several branches of the caller.
    return out.persist(StorageLevel.MEMORY_AND_DISK)


def unseen_top_n(train: DataFrame, scores: DataFrame, n: int,
                 user_groups: DataFrame | None = None, group_col: str = "_g") -> DataFrame:
    """For each train user, the best ``n`` scored programs absent from their train rows.

    ``scores`` has one row per candidate program (``item_id``, ``score``),
    or per (group, program) when ``user_groups`` (``user_id``, group) says
    which group's ranking each user draws from.  A user with h seen
    programs expands to at most n + h positions of its ranking, which are
    anti-joined with its history.  Returns ``user_id, item_id, score, rank``.
    """
    hist = train.groupBy("user_id").agg(F.count(F.lit(1)).alias("_h"))
    if user_groups is None:
        scores = scores.withColumn(group_col, F.lit(0))
        hist = hist.withColumn(group_col, F.lit(0))
    else:
        hist = hist.join(user_groups.select("user_id", group_col), "user_id")
    ranked = global_rank(scores, "score", group_col)
    # One row per ranking group (one, or one per category): broadcast, so the
    # users are never shuffled on the few group keys.
    sizes = ranked.select(group_col, "_n_items").distinct()
    hist = hist.join(F.broadcast(sizes), group_col)
    upto = F.least(F.col("_h") + F.lit(n), F.col("_n_items")) - 1
    cand = hist.select("user_id", group_col,
                       F.explode(F.sequence(F.lit(0).cast("long"), upto.cast("long"))).alias("gr"))
    # The first positions are shared by every user: broadcast the ranking (one row
    # per program) after a size check, else leave the skewed keys to adaptive splitting.
    cand = cand.join(bounded_broadcast(ranked.select(group_col, "gr", "item_id", "score")),
                     [group_col, "gr"])
    unseen = cand.join(train.select("user_id", "item_id"), ["user_id", "item_id"], "left_anti")
    w = Window.partitionBy("user_id").orderBy("gr")
    return (unseen.withColumn("rank", F.row_number().over(w)).where(F.col("rank") <= n)
            .select("user_id", "item_id", "score", F.col("rank").cast("int")))


def popularity_slates(train: DataFrame, pop: DataFrame, items: DataFrame, n: int = 20) -> DataFrame:
    """Top-``n`` unseen train programs by popularity for every train user."""
    top = unseen_top_n(train, pop.select("item_id", F.col("pop_score").alias("score")), n)
    out = with_category(top, items)
    return out.select("user_id", "item_id", "rank", F.round("score", 6).alias("score"), "category")


# DuckDB statements giving the same rows as the operators above; ``{pop}``
# produces popularity_scores, ``{train}`` the train rows, ``{items}``
# catalogue_items.  Used to test the operators.
POPULAR_TOP_K_SQL = """
SELECT rank::INTEGER, item_id, round(pop_score, 6), coalesce(i.category, 'unknown') FROM (
  SELECT p.item_id, p.pop_score,
         row_number() OVER (ORDER BY round(p.pop_score, 9) DESC, p.item_id) AS rank
  FROM ({pop}) p(item_id, pop_sum, pop_score)) r
LEFT JOIN ({items}) i USING (item_id) WHERE rank <= 10
"""

POPULARITY_SLATES_SQL = """
WITH p AS (SELECT * FROM ({pop}) p(item_id, pop_sum, pop_score)), t AS ({train}),
u AS (SELECT DISTINCT user_id FROM t),
c AS (SELECT u.user_id, p.item_id, p.pop_score FROM u CROSS JOIN p
      WHERE NOT EXISTS (SELECT 1 FROM t WHERE t.user_id = u.user_id AND t.item_id = p.item_id)),
r AS (SELECT *, row_number() OVER (PARTITION BY user_id ORDER BY round(pop_score, 9) DESC, item_id) AS rank FROM c)
SELECT r.user_id, r.item_id, rank::INTEGER, round(pop_score, 6), coalesce(i.category, 'unknown')
FROM r LEFT JOIN ({items}) i USING (item_id) WHERE rank <= 20
"""
