"""Answers to scoring requests from slates that were published before, with their age."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators.features import attach
from civicrank.operators.ranking import popular_top_k
from civicrank.operators.requests import request_is_valid

FRESH_HOURS = 24


def slate_histories(slates: DataFrame) -> DataFrame:
    """``(user_id, published)``: each resident's slates as ``(at, batch_id, programs)``.

    ``slates`` has no repeated rows.  A slate counts as published once its
    last row is.  A resident has one slate per batch, so the array stays short.
    """
    lists = slates.groupBy("user_id", "batch_id").agg(
        F.max("generated_at").alias("at"), F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("ranked"))
    slate = F.struct("at", "batch_id", F.col("ranked.item_id").alias("programs"))
    return lists.groupBy("user_id").agg(F.collect_list(slate).alias("published"))


def serve_from_slates(requests: DataFrame, slates: DataFrame, pop: DataFrame, items: DataFrame,
                      params: Params = Params()) -> DataFrame:
    """The first ``k`` programs of the latest slate that each valid request could see, else the most popular ones.

    Of slates published at the same time the greatest batch id answers.  The
    history of a resident joins as one row, so the requests of a busy account
    can be split over tasks.
    """
    popular = popular_top_k(pop, items, params.request_k_max).agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("popular"))
    asked = requests.where(request_is_valid(params)).select("request_id", "user_id", "k", "requested_at")
    joined = attach(asked.join(slate_histories(slates), "user_id", "left"), popular)
    seen = F.filter("published", lambda slate: slate["at"] <= F.col("requested_at"))
    found = joined.withColumn("slate", F.array_max(seen))
    age = (F.unix_micros("requested_at") - F.unix_micros("slate.at")) / F.lit(3.6e9)
    programs = F.coalesce("slate.programs", "popular.item_id")
    return found.select(
        "request_id", "user_id", F.when(F.col("slate").isNull(), "popular").otherwise("slate").alias("source"),
        F.col("slate.batch_id").alias("batch_id"), age.alias("age_hours"), (age > FRESH_HOURS).alias("stale"),
        F.slice(programs, F.lit(1), F.col("k").cast("int")).alias("item_ids"))


# DuckDB statement giving the same rows; ``{pop}`` produces popularity_scores.
SERVE_SQL = """
WITH s AS (SELECT DISTINCT * FROM published_slates),
l AS (SELECT user_id, batch_id, max(generated_at) AS published, list(item_id ORDER BY rank) AS programs FROM s GROUP BY ALL),
p AS (SELECT list(item_id ORDER BY round(pop_score, 9) DESC, item_id) AS popular FROM ({pop}) p(item_id, pop_sum, pop_score)),
r AS (SELECT *, row_number() OVER () AS n FROM rec_requests WHERE user_id IS NOT NULL AND k BETWEEN 1 AND 50),
a AS (SELECT n, arg_max(l, (published, batch_id)) AS slate FROM r JOIN l ON r.user_id = l.user_id AND published <= requested_at
      GROUP BY n)
SELECT request_id, user_id, CASE WHEN slate IS NULL THEN 'popular' ELSE 'slate' END, slate.batch_id,
       (epoch_us(requested_at) - epoch_us(slate.published)) / 3.6e9, epoch_us(requested_at) - epoch_us(slate.published) > 86400000000,
       coalesce(slate.programs, popular)[1:k]
FROM r LEFT JOIN a USING (n), p
"""
