"""Chances that a resident opens a program on a slate, apart from the place where it is shown.

Residents open what stands on top, so openings alone favour whatever stood
there before.  The log odds of an opening are taken as the sum of an effect of
the rank and an effect of the program.  The data are first reduced to counts
per program and rank; a program with few examples stays near the average.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicrank.operators.features import attach

#: Examples that an unseen rank is taken to have, at the average opening share.
PRIOR_EXAMPLES = 10.0
#: Steps of Newton's method for the effect of a program, each of them at most 1.
STEPS = 12


def chance(log_odds: Column) -> Column:
    return F.lit(1.0) / (F.lit(1.0) + F.exp(-log_odds))


def opening_examples(events: DataFrame) -> DataFrame:
    """``(batch_id, user_id, rank, item_id, opened)``: one row per place that was shown; repeated events change nothing."""
    placed = events.where("batch_id is not null and user_id is not null and rank is not null")
    return placed.groupBy("batch_id", "user_id", "rank").agg(
        F.min("item_id").alias("item_id"), F.bool_or(F.col("action") == "opened").alias("opened"),
        F.bool_or(F.col("action") == "shown").alias("shown")).where("shown").drop("shown")


def rank_effects(counts: DataFrame, ranks: DataFrame) -> DataFrame:
    """``(rank, base)``: log odds of an opening at each of the ``ranks``; one without examples has the average."""
    total = counts.agg((F.coalesce(F.sum("n_opened"), F.lit(0)) + 1).alias("opened"), (F.coalesce(F.sum("n"), F.lit(0)) + 2).alias("all"))
    per_rank = ranks.select("rank").distinct().join(
        counts.groupBy("rank").agg(F.sum("n").alias("n"), F.sum("n_opened").alias("n_opened")), "rank", "left")
    share = F.col("opened") / F.col("all")
    smooth = (F.coalesce("n_opened", F.lit(0)) + PRIOR_EXAMPLES * share) / (F.coalesce("n", F.lit(0)) + PRIOR_EXAMPLES)
    return attach(per_rank, total).select("rank", F.ln(smooth / (1 - smooth)).alias("base"))


def program_effects(counts: DataFrame, effects: DataFrame) -> DataFrame:
    """``(item_id, effect)``: how much the program moves the log odds at every rank.

    Effects are estimated with a normal prior around 0.  Its variance is what
    the programs' openings vary beyond chance.
    """
    expected = chance(F.col("base"))
    cells = counts.join(effects, "rank").groupBy("item_id").agg(
        F.collect_list(F.struct("n", "n_opened", "base")).alias("cells"),
        F.sum(F.col("n_opened") - F.col("n") * expected).alias("surplus"),
        F.sum(F.col("n") * expected * (1 - expected)).alias("variance"))
    spread = cells.agg(F.try_divide(F.sum(F.col("surplus") ** 2 - F.col("variance")), F.sum(F.col("variance") ** 2)).alias("spread"))
    known = attach(cells, spread.select((1 / F.greatest("spread", F.lit(1e-6))).alias("precision")))

    def step(effect: Column, _: Column) -> Column:
        at = lambda cell: chance(cell["base"] + effect)
        slope = F.aggregate("cells", -effect * F.col("precision"), lambda s, c: s + c["n_opened"] - c["n"] * at(c))
        bend = F.aggregate("cells", F.col("precision"), lambda s, c: s + c["n"] * at(c) * (1 - at(c)))
        return effect + F.greatest(F.lit(-1.0), F.least(F.lit(1.0), slope / bend))

    return known.select("item_id", F.aggregate(F.sequence(F.lit(1), F.lit(STEPS)), F.lit(0.0), step).alias("effect"))


def rerank_latest_batch(slates: DataFrame, events: DataFrame) -> DataFrame:
    """Every place of the latest batch with the chance of an opening there and at rank 1, and the order by the latter.

    ``slates`` has no repeated rows.  Only events before the batch was first
    published are learnt from.  A program without examples counts as average.
    """
    latest = attach(slates, slates.agg(F.max("batch_id").alias("latest"))).where("batch_id = latest").select(
        "user_id", "rank", "item_id", "generated_at")
    known = attach(events, latest.agg(F.min("generated_at").alias("published"))).where("occurred_at < published")
    counts = opening_examples(known).groupBy("item_id", "rank").agg(
        F.count(F.lit(1)).alias("n"), F.count_if("opened").alias("n_opened"))
    first = slates.sparkSession.range(1).select(F.lit(1).alias("rank"))
    effects = rank_effects(counts, latest.select("rank").union(counts.select("rank")).union(first))
    top = effects.where("rank = 1").select(F.col("base").alias("top"))
    scored = attach(latest.join(effects, "rank").join(program_effects(counts, effects), "item_id", "left"), top)
    effect = F.coalesce("effect", F.lit(0.0))
    chances = scored.select("user_id", "rank", "item_id", chance(F.col("base") + effect).alias("p_open"),
                            chance(F.col("top") + effect).alias("p_first"))
    order = Window.partitionBy("user_id").orderBy(F.desc("p_first"), "rank")
    return chances.withColumn("new_rank", F.row_number().over(order))
