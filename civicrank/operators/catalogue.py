"""Program catalogue: one row per program with its primary category.

The feed sends genre flags by position; a program's category is the name of
its first maximal flag.  Ids that the feed sent more than once are reduced to
one deterministic row, so that later joins on ``item_id`` never multiply rows.
"""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.functions.columns import primary_position

UNKNOWN = "unknown"


def category_of_position(df: DataFrame, genres: DataFrame, position_col: str,
                         n_positions: int = 19) -> DataFrame:
    """Add ``category``: the genre name at ``position_col``, or 'unknown'.

    ``genres`` is a fixed lookup of a few dozen rows; Spark broadcasts it by
    its size estimate, so the large side is never shuffled for this join.
    """
    g = genres.select(F.col("position").cast("int").alias("_gpos"), F.col("name").alias("_gname"))
    pos = F.col(position_col)
    out = df.join(g, pos == F.col("_gpos"), "left")
    cat = F.when(pos >= n_positions, F.lit(UNKNOWN)).otherwise(F.coalesce(F.col("_gname"), F.lit(UNKNOWN)))
    return out.withColumn("category", cat).drop("_gpos", "_gname")


def item_rows_with_category(catalogue: DataFrame, genres: DataFrame, n_positions: int = 19) -> DataFrame:
    """Every catalogue row (repeats kept) with ``item_name`` and ``category``."""
    base = catalogue.select(
        "item_id",
        F.col("title").alias("item_name"),
        primary_position("genre_flags").alias("_pos"),
    )
    return category_of_position(base, genres, "_pos", n_positions).drop("_pos")


def catalogue_items(catalogue: DataFrame, genres: DataFrame, n_positions: int = 19) -> DataFrame:
    """One row per program: the row with the smallest title (nulls last), then category.

    A plain ``groupBy`` with ``min`` over a struct keeps the choice
    deterministic and lets Spark combine partial results before the shuffle.
    """
    rows = item_rows_with_category(catalogue, genres, n_positions)
    best = F.min(F.struct(F.col("item_name").isNull().alias("t_null"),
                          F.col("item_name").alias("t"), F.col("category").alias("c")))
    return (
        rows.groupBy("item_id").agg(best.alias("b"))
        .select("item_id", F.col("b.t").alias("item_name"), F.col("b.c").alias("category"))
    )


def catalogue_conflicts(catalogue: DataFrame) -> DataFrame:
    """Program ids sent more than once, with how their rows disagree."""
    return (
        catalogue.groupBy("item_id")
        .agg(
            F.count(F.lit(1)).alias("n_rows"),
            F.count_distinct("title").alias("n_titles"),
            (F.min("genre_flags") != F.max("genre_flags")).alias("flags_differ"),
        )
        .where(F.col("n_rows") >= 2)
        .select("item_id", "n_rows", F.col("n_titles").cast("long"),
                F.coalesce("flags_differ", F.lit(False)).alias("flags_differ"))
    )


def catalogue_ids(catalogue: DataFrame) -> DataFrame:
    """Distinct program ids of the catalogue (repeated ids collapse)."""
    return catalogue.select("item_id").where(F.col("item_id").isNotNull()).distinct()


# DuckDB statement over the raw ``catalogue`` and ``genres`` tables giving the
# same rows as ``catalogue_items``; used to test it.
CATALOGUE_ITEMS_SQL = """
WITH pos AS (
  SELECT item_id, title,
         CASE WHEN genre_flags IS NULL OR len(genre_flags) = 0 THEN 0
              ELSE coalesce(list_position(genre_flags, list_max(genre_flags)) - 1, 0) END AS p
  FROM catalogue
), named AS (
  SELECT pos.item_id, pos.title AS item_name,
         CASE WHEN pos.p >= 19 THEN 'unknown' ELSE coalesce(g.name, 'unknown') END AS category
  FROM pos LEFT JOIN genres g ON g.position = pos.p
)
SELECT item_id, item_name, category FROM (
  SELECT *, row_number() OVER (PARTITION BY item_id
             ORDER BY item_name ASC NULLS LAST, category ASC) AS rn
  FROM named) WHERE rn = 1
"""
