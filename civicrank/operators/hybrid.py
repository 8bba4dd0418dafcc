"""Hybrid model pieces: user state, category affinity, cold-start blend, routing.

A user with fewer than ``cold_start_min`` train cells is scored by the
cold-start blend of popularity and category affinity; everyone else by the
dot product of factor vectors.  Users are routed *before* scoring, so no
work is spent on factor scores that would be discarded.

Factor arithmetic stays relational: user factors ``A . V`` are folded from
the confidence cells with one sum per dimension in a single aggregation --
combined map-side, so a heavy user never gathers its cells in one task --
and pair scores are
``aggregate(zip_with(u, v, *), 0, +)`` over joined arrays.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators.features import attach

COLLABORATIVE = "collaborative"
COLD_BLEND = "cold_start_blend"
COLD_POPULARITY = "cold_start_popularity"


def hybrid_user_state(confidence: DataFrame, users: DataFrame, params: Params = Params()) -> DataFrame:
    """History size (cells with positive confidence), preferred category, cold flag."""
    hist = confidence.groupBy("user_id").agg(F.count_if(F.col("confidence") > 0).alias("history_count"))
    j = hist.join(users.select("user_id", "preferred_category"), "user_id", "left")
    return j.select("user_id", F.col("history_count").cast("long"), "preferred_category",
                    (F.col("history_count") < params.cold_start_min).alias("cold"))


def content_affinity(content_items: DataFrame, users: DataFrame) -> DataFrame:
    """Min-max scaled category match of each train program for each preferred category.

    The raw match is 0/1, so the scaled value equals the match unless every
    program or no program has the category, in which case it is 0.  The
    distinct preferred categories form a small array (bounded by the
    category vocabulary) that is exploded next to every program.
    """
    prefs = users.where(F.col("preferred_category").isNotNull()).agg(
        F.collect_set("preferred_category").alias("_prefs"))
    per_cat = content_items.groupBy("category").agg(F.count(F.lit(1)).alias("_n_cat"))
    n_items = content_items.agg(F.count(F.lit(1)).alias("_n_items"))
    grid = attach(content_items.select("item_id", "category"), prefs) \
        .select("item_id", "category", F.explode("_prefs").alias("preferred_category"))
    g = grid.join(per_cat.withColumnRenamed("category", "preferred_category"), "preferred_category", "left")
    g = attach(g, n_items)
    n_match = F.coalesce("_n_cat", F.lit(0))
    varies = (n_match > 0) & (n_match < F.col("_n_items"))
    raw = (F.col("category") == F.col("preferred_category")).cast("double")
    aff = F.when(varies, raw).otherwise(F.lit(0.0))
    return g.select("preferred_category", "item_id", aff.alias("affinity"))


def cold_start_scores(affinity: DataFrame, pop: DataFrame) -> DataFrame:
    """0.5 * popularity + 0.5 * affinity per (preferred category, program)."""
    j = affinity.join(pop.select("item_id", "pop_score"), "item_id", "left")
    score = F.lit(0.5) * F.coalesce("pop_score", F.lit(0.0)) + F.lit(0.5) * F.col("affinity")
    return j.select("preferred_category", "item_id", score.alias("score"))


def user_factors(confidence: DataFrame, item_factors: DataFrame, k: int) -> DataFrame:
    """User factors ``A . V``: per user, sum of confidence times the item's factor vector.

    ``item_factors`` has ``item_id, factors array<double>`` of length ``k``.
    """
    cells = confidence.join(item_factors.select("item_id", "factors"), "item_id", "inner")
    sums = [F.sum(F.col("confidence") * F.col("factors")[d]).alias(f"s{d}") for d in range(k)]
    return cells.groupBy("user_id").agg(*sums).select("user_id", F.array(*[f"s{d}" for d in range(k)]).alias("factors"))


def dot(a, b):
    return F.aggregate(F.zip_with(a, b, lambda x, y: x * y), F.lit(0.0), lambda acc, x: acc + x)


def pair_scores(pairs: DataFrame, users_f: DataFrame, items_f: DataFrame) -> DataFrame:
    """Dot product of user and item factors for each (user, item) pair."""
    j = pairs.select("user_id", "item_id") \
        .join(users_f.select("user_id", F.col("factors").alias("_u")), "user_id", "left") \
        .join(items_f.select("item_id", F.col("factors").alias("_v")), "item_id", "left")
    return j.select("user_id", "item_id", dot("_u", "_v").alias("score"))


def hybrid_pair_scores(pairs: DataFrame, state: DataFrame, cold_scores: DataFrame,
                       users_f: DataFrame, items_f: DataFrame, params: Params = Params()) -> DataFrame:
    """Route each pair by its user's history, then score only on that route."""
    routed = pairs.select("user_id", "item_id").join(
        state.select("user_id", "history_count", "preferred_category"), "user_id", "left")
    is_cold = F.coalesce(F.col("history_count"), F.lit(0)) < params.cold_start_min
    cold = routed.where(is_cold).join(
        cold_scores, ["preferred_category", "item_id"], "left") \
        .select("user_id", "item_id", F.lit("cold").alias("route"), "score")
    warm = pair_scores(routed.where(~is_cold).select("user_id", "item_id"), users_f, items_f) \
        .select("user_id", "item_id", F.lit("factor").alias("route"), "score")
    return cold.unionByName(warm)


# DuckDB statements giving the same rows as the operators above; ``{content}``
# produces item_content, ``{users}`` user_features, ``{pop}``
# popularity_scores and ``{confidence}`` confidence_matrix.
USER_STATE_SQL = """
SELECT c.user_id, count(*) FILTER (WHERE confidence > 0)::BIGINT AS h, u.preferred_category,
       count(*) FILTER (WHERE confidence > 0) < 3
FROM ({confidence}) c LEFT JOIN (SELECT * FROM ({users}) u(user_id, a, b, c2, d, e, f, g, preferred_category)) u
USING (user_id) GROUP BY c.user_id, u.preferred_category
"""

CONTENT_AFFINITY_SQL = """
WITH ci AS (SELECT item_id, category FROM ({content}) x(item_id, category, content)),
pc AS (SELECT DISTINCT preferred_category AS pc
       FROM ({users}) u(user_id, a, b, c2, d, e, f, g, preferred_category) WHERE preferred_category IS NOT NULL),
g AS (SELECT pc, item_id, (category = pc)::INTEGER::DOUBLE AS raw FROM pc CROSS JOIN ci),
mm AS (SELECT pc, min(raw) AS lo, max(raw) AS hi FROM g GROUP BY pc)
SELECT g.pc, g.item_id, CASE WHEN hi = lo THEN 0.0 ELSE (raw - lo) / (hi - lo) END
FROM g JOIN mm USING (pc)
"""

COLD_START_SQL = """
SELECT a.pc, a.item_id, 0.5 * coalesce(p.pop_score, 0.0) + 0.5 * a.aff
FROM ({affinity}) a(pc, item_id, aff) LEFT JOIN (SELECT * FROM ({pop}) p(item_id, s, pop_score)) p USING (item_id)
"""
