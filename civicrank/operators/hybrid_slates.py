"""Slates of unseen programs from the hybrid model, who and what may be in them, and why.

Residents with enough history are scored by their factors, the others by the
cold-start blend of their preferred category.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators.factors import top_n_by_factors
from civicrank.operators.hybrid import COLD_POPULARITY, dot
from civicrank.operators.ranking import popular_top_k, ranking_order, top_n_per_group, unseen_top_n, with_category
from civicrank.operators.requests import REJECTED, route_requests

COLD, FACTOR = "cold", "factor"


def unseen_by_route(train: DataFrame, users: DataFrame, item_factors: DataFrame, cold_scores: DataFrame,
                    n: int, params: Params = Params()) -> DataFrame:
    """``(user_id, item_id, rank, score, route)``: the best ``n`` unseen programs of each of the ``users``.

    ``users`` has ``user_id, factors, history_count, preferred_category``.
    Programs missing from ``item_factors`` and ``cold_scores`` are no
    candidates.  Scores are not rounded.
    """
    is_cold = F.col("history_count") < params.cold_start_min
    found = top_n_by_factors(users.where(~is_cold).select("user_id", "factors"), item_factors.select("item_id", "factors"),
                             n, seen=train.select("user_id", "item_id"))
    found = found.where(~F.isnan("score") & (F.abs("score") != float("inf")))
    warm = top_n_per_group(found, ["user_id"], n, ranking_order()).withColumn("route", F.lit(FACTOR))
    groups = users.where(is_cold).select("user_id", F.col("preferred_category").alias("_g"))
    cold = unseen_top_n(train.join(groups, "user_id", "left_semi"), cold_scores.withColumnRenamed("preferred_category", "_g"),
                        n, user_groups=groups, group_col="_g").withColumn("route", F.lit(COLD))
    columns = ["user_id", "item_id", F.col("rank").cast("int").alias("rank"), "score", "route"]
    return warm.select(*columns).unionByName(cold.select(*columns))


def finished(slates: DataFrame, items: DataFrame) -> DataFrame:
    """Slates with rounded scores and the categories of their programs."""
    return with_category(slates, items).select(
        "user_id", "rank", "item_id", F.round("score", 6).alias("score"), "category", "route")


def open_programs(programs: DataFrame, windows: DataFrame, at: str) -> DataFrame:
    """The programs that may be recommended at the UTC time ``at``: those without windows, or inside one."""
    now = F.lit(at).cast("timestamp")
    is_open = F.coalesce(F.col("opens_at") <= now, F.lit(True)) & F.coalesce(F.col("closes_at") > now, F.lit(True))
    closed = windows.groupBy("item_id").agg(F.bool_or(is_open).alias("open")).where("not open")
    return programs.join(closed, "item_id", "left_anti")


def opted_in(users: DataFrame, opt_outs: DataFrame, at: str) -> DataFrame:
    """The users whose last change up to the UTC time ``at`` isn't an opt-out; of changes at one time an opt-out wins."""
    last = opt_outs.where(F.col("changed_at") <= F.lit(at).cast("timestamp")).groupBy("user_id").agg(
        F.max(F.struct("changed_at", "opted_out")).alias("last"))
    return users.join(last.where("last.opted_out"), "user_id", "left_anti")


def answer_unseen(requests: DataFrame, train: DataFrame, users: DataFrame, item_factors: DataFrame, cold_scores: DataFrame,
                  pop: DataFrame, items: DataFrame, params: Params = Params()) -> DataFrame:
    """The best ``k`` unseen programs for every valid request, as the nightly slates would rank them.

    Each requested resident is scored once; residents without history share
    the popular list.
    """
    routed = route_requests(requests, users, params).where(F.col("strategy") != REJECTED)
    asked = users.join(routed.select("user_id"), "user_id", "left_semi")
    known = unseen_by_route(train, asked, item_factors, cold_scores, params.request_k_max, params).drop("route")
    # The popular list has at most k_max rows.
    popular = F.broadcast(popular_top_k(pop, items, params.request_k_max).select("rank", "item_id", "score"))
    is_new = F.col("strategy") == COLD_POPULARITY
    answers = routed.where(~is_new).join(known, "user_id").where("rank <= k").unionByName(
        routed.where(is_new).withColumn("rank", F.explode(F.sequence(F.lit(1), "k"))).join(popular, "rank"))
    return with_category(answers, items).select("request_id", "user_id", "strategy", "known_user", "rank", "item_id",
                                                F.round("score", 6).alias("score"), "category")


def explain_recommendations(slates: DataFrame, confidence: DataFrame, item_factors: DataFrame, items: DataFrame) -> DataFrame:
    """For each program recommended by factors, the program of the resident's history that adds most to its score.

    A factor score is a sum over the history.  The resident's slate travels
    as one row to each history row, so long histories can be split over tasks.
    """
    vectors = item_factors.select("item_id", "factors")
    wanted = slates.where(F.col("route") == FACTOR).select("user_id", "rank", "item_id").join(vectors, "item_id").groupBy(
        "user_id").agg(F.collect_list(F.struct("rank", "item_id", "factors")).alias("slate"))
    history = confidence.select("user_id", "item_id", "confidence").join(vectors, "item_id").select(
        "user_id", F.col("item_id").alias("because"), "confidence", F.col("factors").alias("own"))
    terms = history.join(wanted, "user_id").select("user_id", "because", "confidence", "own", F.explode("slate").alias("s")).select(
        "user_id", "s.rank", "s.item_id", "because", (F.col("confidence") * dot("own", "s.factors")).alias("term"))
    best = terms.groupBy("user_id", "rank", "item_id").agg(
        F.max(F.struct(F.round("term", 9).alias("order"), (-F.col("because")).alias("first"), "term")).alias("best"))
    names = items.select(F.col("item_id").alias("because_item_id"), F.col("item_name").alias("because_item_name"))
    return best.select("user_id", "rank", "item_id", (-F.col("best.first")).alias("because_item_id"),
                       F.round("best.term", 6).alias("contribution")).join(names, "because_item_id", "left").select(
        "user_id", "rank", "item_id", "because_item_id", "because_item_name", "contribution")
