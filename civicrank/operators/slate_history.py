"""Slates over time: how batches differ, and the slate that serves each resident now."""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.operators.catalogue import catalogue_ids
from civicrank.operators.features import attach
from civicrank.operators.ranking import popular_top_k, with_category
from civicrank.sources.sinks import write_table


def slate_acceptance_report(slates: DataFrame, items: DataFrame, pop: DataFrame, n_popular: int = 20) -> DataFrame:
    """Per batch: how far slates changed, how varied they are and how much they repeat the popular list.

    ``slates`` has no repeated rows.  A slate is short, so it is compared
    with the resident's slate before it as an array.
    """
    popular = popular_top_k(pop, items, n_popular).agg(F.collect_list("item_id").alias("popular"))
    rows = with_category(slates.select("batch_id", "user_id", "rank", "item_id"), items)
    lists = rows.groupBy("batch_id", "user_id").agg(
        F.array_sort(F.collect_list(F.struct("rank", "item_id"))).alias("ranked"),
        F.count_distinct("category").alias("n_categories")).select(
        "batch_id", "user_id", "n_categories", F.col("ranked.item_id").alias("programs"))
    previous = F.lag("programs").over(Window.partitionBy("user_id").orderBy("batch_id"))
    compared = attach(lists.withColumn("previous", previous), popular)

    def share_in(other: str):
        return F.size(F.array_intersect("programs", other)) / F.size(F.array_distinct("programs"))

    return compared.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_slates"), F.count("previous").alias("n_with_previous"),
        F.count_if(F.col("programs") == F.col("previous")).alias("n_unchanged"),
        F.avg(F.when(F.col("previous").isNotNull(), share_in("previous"))).alias("mean_overlap"),
        F.count_if((F.size("programs") > 1) & (F.col("n_categories") == 1)).alias("n_single_category"),
        F.avg(share_in("popular")).alias("popular_share"))


def sound_slates(slates: DataFrame, catalogue: DataFrame) -> DataFrame:
    """One row per slate whose programs are all in the catalogue and hold one rank each."""
    known = catalogue_ids(catalogue).withColumn("known", F.lit(True))
    row = F.struct("rank", "item_id", "score", "category", "model_version", "generated_at")
    lists = slates.join(known, "item_id", "left").groupBy("user_id", "batch_id").agg(
        F.array_sort(F.collect_list(row)).alias("ranked"), F.count("known").alias("n_known"))
    placed = F.array_distinct(F.transform("ranked", lambda r: F.struct(r["rank"], r["item_id"])))
    sound = (F.col("n_known") == F.size("ranked")) & (F.size(F.array_distinct("ranked.item_id")) == F.size(placed))
    return lists.where(sound).select(
        "user_id", "batch_id", F.col("ranked")[0]["model_version"].alias("model_version"),
        F.col("ranked")[0]["generated_at"].alias("generated_at"),
        F.transform("ranked", lambda r: F.struct(*[r[c].alias(c) for c in ("rank", "item_id", "score", "category")]))
        .alias("recommendations"))


def refresh_lookup(spark: SparkSession, sound: DataFrame, path: str, before: str | None = None) -> DataFrame:
    """Write the lookup table at ``path``: the table ``before`` with the residents of newer sound slates replaced.

    Each refresh writes a table of its own, so readers keep the one before until
    the new one is complete, and a stopped refresh can simply run again.
    """
    rows = sound if before is None else spark.read.parquet(before).unionByName(sound)
    columns = [c for c in sound.columns if c != "user_id"]
    latest = rows.groupBy("user_id").agg(F.max_by(F.struct(*columns), "batch_id").alias("slate"))
    return spark.read.parquet(write_table(latest.select("user_id", "slate.*"), path))


# DuckDB statements giving the same rows as the functions above; ``{items}``
# produces catalogue_items, ``{popular}`` the 20 most popular programs.
ACCEPTANCE_SQL = """
WITH s AS (SELECT DISTINCT * FROM published_slates),
l AS (SELECT batch_id, user_id, list(item_id ORDER BY rank) AS p, count(DISTINCT coalesce(i.category, 'unknown')) AS c
      FROM s LEFT JOIN ({items}) i USING (item_id) GROUP BY ALL),
x AS (SELECT *, (SELECT arg_max(b.p, b.batch_id) FROM l b WHERE b.user_id = l.user_id AND b.batch_id < l.batch_id) AS q FROM l),
t AS (SELECT list(item_id) AS top FROM ({popular}) t(rank, item_id))
SELECT batch_id, count(*), count(q), count(*) FILTER (p = q),
       avg(CASE WHEN q IS NOT NULL THEN len(list_intersect(p, q)) / len(list_distinct(p)) END),
       count(*) FILTER (len(p) > 1 AND c = 1), avg(len(list_intersect(p, top)) / len(list_distinct(p)))
FROM x, t GROUP BY batch_id
"""

CURRENT_SLATES_SQL = """
WITH s AS (SELECT DISTINCT * FROM published_slates),
bad AS (SELECT batch_id, user_id FROM s WHERE item_id NOT IN (SELECT item_id FROM catalogue)
        UNION SELECT batch_id, user_id FROM s GROUP BY batch_id, user_id, item_id HAVING count(DISTINCT rank) > 1),
last AS (SELECT user_id, max(batch_id) AS batch_id FROM s ANTI JOIN bad USING (batch_id, user_id) GROUP BY user_id)
SELECT user_id, batch_id, arg_min(model_version, rank), arg_min(generated_at, rank),
       list(row(rank, item_id, score, category) ORDER BY rank)
FROM s SEMI JOIN last USING (user_id, batch_id) GROUP BY user_id, batch_id
"""
