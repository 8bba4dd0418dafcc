"""Scoring requests: validation, routing and top-k answers for a request table.

Requests are answered in bulk.  Each distinct collaborative user is scored
once against every train program (vectorised, top ``k_max`` kept), and each
request then takes the first ``k`` rows of its user's list; cold and unknown
users share one global popularity list.  Repeated users therefore cost one
scoring, and the output grows with the number of requests times k.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators.factors import top_n_by_factors
from civicrank.operators.hybrid import COLD_BLEND, COLD_POPULARITY, COLLABORATIVE
from civicrank.operators.ranking import ranking_order, top_n_per_group, with_category

REJECTED = "rejected"


def request_is_valid(params: Params = Params()):
    k = F.col("k")
    return F.col("user_id").isNotNull() & k.isNotNull() & (k >= 1) & (k <= params.request_k_max)


def reject_bad_requests(requests: DataFrame, params: Params = Params()) -> DataFrame:
    """Requests that cannot be answered, with the reason."""
    reason = F.when(F.col("user_id").isNull(), F.lit("missing_user")).otherwise(F.lit("invalid_k"))
    return requests.where(~request_is_valid(params)).select(
        "request_id", "user_id", F.col("k").cast("int"), reason.alias("reason"))


def route_requests(requests: DataFrame, state: DataFrame, params: Params = Params()) -> DataFrame:
    """Every request with ``known_user`` and ``strategy`` ('rejected' if invalid)."""
    s = state.select("user_id", "history_count")
    j = requests.join(s, "user_id", "left")
    known = F.col("history_count").isNotNull()
    strategy = (F.when(~request_is_valid(params), F.lit(REJECTED))
                .when(known & (F.col("history_count") >= params.cold_start_min), F.lit(COLLABORATIVE))
                .when(known, F.lit(COLD_BLEND))
                .otherwise(F.lit(COLD_POPULARITY)))
    return j.select("request_id", "user_id", F.col("k").cast("int").alias("k"),
                    known.alias("known_user"), strategy.alias("strategy"))


def request_strategy_mix(requests: DataFrame, state: DataFrame, params: Params = Params()) -> DataFrame:
    """Requests and distinct users per route."""
    r = route_requests(requests, state, params)
    return r.groupBy("strategy").agg(
        F.count(F.lit(1)).alias("n_requests"), F.count_distinct("user_id").alias("n_users"),
    ).select("strategy", F.col("n_requests").cast("long"), F.col("n_users").cast("long"))


def score_requests(requests: DataFrame, state: DataFrame, users_f: DataFrame, items_f: DataFrame,
                   pop: DataFrame, items: DataFrame, params: Params = Params()) -> DataFrame:
    """Top-k programs for every valid request.

    ``users_f``/``items_f`` are factor tables (``user_id|item_id, factors``),
    ``pop`` has ``item_id, pop_score`` for every train program.  Seen
    programs are not excluded.
    """
    routed = route_requests(requests, state, params).where(F.col("strategy") != REJECTED)
    k_max = params.request_k_max
    collab_users = routed.where(F.col("strategy") == COLLABORATIVE).select("user_id").distinct()
    cands = top_n_by_factors(users_f.join(collab_users, "user_id", "left_semi"), items_f, k_max)
    per_user = top_n_per_group(cands, ["user_id"], k_max, ranking_order())
    popular = pop.select("item_id", F.col("pop_score").alias("score")).orderBy(*ranking_order()).limit(k_max)
    popular = top_n_per_group(popular.withColumn("_g", F.lit(1)), ["_g"], k_max, ranking_order()).drop("_g")

    collab = routed.where(F.col("strategy") == COLLABORATIVE).join(per_user, "user_id") \
        .where(F.col("rank") <= F.col("k"))
    # The popularity list has at most k_max rows, so broadcasting it is bounded.
    cold = routed.where(F.col("strategy") != COLLABORATIVE) \
        .withColumn("rank", F.explode(F.sequence(F.lit(1), F.col("k")))) \
        .join(F.broadcast(popular), "rank")
    cols = ["request_id", "user_id", "strategy", "known_user", "rank", "item_id", "score"]
    answered = collab.select(*cols).unionByName(cold.select(*cols))
    out = with_category(answered, items)
    return out.select("request_id", "user_id", "strategy", "known_user", F.col("rank").cast("int"),
                      "item_id", F.round("score", 6).alias("score"), "category")
