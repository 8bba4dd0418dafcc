"""Mixing sources to target weights by entropy balancing.

Every source has a target number of words.  Among all document rates that
meet the targets and stay within a limit, the mix takes those closest to one
copy each, in relative entropy.  The convex dual of that problem has one
unknown per source, found by Newton's method; its solution tilts the rates
exponentially: ``rate = exp(tilt * sqrt(size / mean size))``.  Departures of
a document are weighed by the square root of its size, which keeps long
documents in sources that shrink.  The rates are then rounded into copies.

Everything runs as DataFrame operations; the driver sees single figures only.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.llm.storage import kept
from civicrank.operators.frames import dense_index

WORD = r"[^\x20\x09-\x0D]+"
TOLERANCE = 1e-7
MAX_STEPS = 100
LONG_SHARE = 1e-3


def source_targets(sizes: DataFrame, weights: tuple[float, ...], share: float, most: float) -> DataFrame:
    """``(source, source_size, target)`` for every source, a struct with its ``name``, which may be null.

    Sources in code point order, null last, take the weights in turn and
    divide ``share`` times all words by them.  No target exceeds ``most``
    times its source's size; what is cut off goes to the others by weight.
    """
    sources = sizes.groupBy("source").agg(F.sum("size").alias("source_size"))
    ranked = dense_index(sources, [F.asc_nulls_last("source.name")], "_rank")
    pick = F.array(*map(F.lit, map(float, weights)))
    ranked = kept(ranked.withColumn("_weight", F.get(pick, (F.col("_rank") % len(weights)).cast("int"))).withColumn(
        "_cap", most * F.col("source_size")))
    total, free = ranked.agg(share * F.sum("source_size"), F.sum("_weight")).first()
    level, capped = (total or 0.0) / (free or 1.0), -1
    while True:
        full = F.col("_weight") * level >= F.col("_cap")
        used, free, now = ranked.agg(F.sum(F.when(full, F.col("_cap"))), F.sum(F.when(~full, F.col("_weight"))),
                                     F.count(F.when(full, 1))).first()
        if now == capped or not free:
            break
        level, capped = (total - (used or 0.0)) / free, now
    return ranked.select("source", "source_size", F.least("_cap", F.col("_weight") * level).alias("target"))


def tilts(sizes: DataFrame, targets: DataFrame, most: float) -> DataFrame:
    """``(source, tilt, mean)``: the dual solution of every source.

    Documents of equal size in a source have equal rates, so Newton's sums
    run over a table of sizes with their counts.  A step that leaves the
    interval known to hold the solution is replaced by its middle.
    """
    counts = kept(sizes.where("size > 0").groupBy("source", "size").agg(F.count("*").alias("n")))
    means = counts.groupBy("source").agg((F.sum(F.col("size") * F.col("n")) / F.sum("n")).alias("mean"))
    state = kept(targets.join(means, "source").select(
        "source", "mean", "target", (F.col("target") >= most * F.col("source_size")).alias("full"),
        F.log(F.col("target") / F.col("source_size")).alias("tilt"),
        F.lit(None).cast("double").alias("low"), F.lit(None).cast("double").alias("high")))
    for _ in range(MAX_STEPS):
        pairs = counts.join(state, "source")
        slope = F.sqrt(F.col("size") / F.col("mean"))
        words = F.col("size") * F.col("n") * _rate(most)
        reached = pairs.groupBy("source", "mean", "target", "full", "tilt", "low", "high").agg(
            F.sum(words).alias("words"), F.sum(F.when(_rate(most) < most, words * slope)).alias("change"))
        short = F.col("words") < F.col("target")
        low = F.when(short, F.col("tilt")).otherwise(F.col("low"))
        high = F.when(short, F.col("high")).otherwise(F.col("tilt"))
        newton = F.col("tilt") + F.log(F.col("target") / F.col("words")) * F.col("words") / F.col("change")
        middle = F.coalesce((low + high) / 2, F.when(short, F.col("tilt") + 1).otherwise(F.col("tilt") - 1))
        inside = newton.isNotNull() & (newton > F.coalesce(low, newton - 1)) & (newton < F.coalesce(high, newton + 1))
        met = F.col("full") | (F.abs(F.col("words") - F.col("target")) <= TOLERANCE * F.col("target"))
        state = kept(reached.select(
            "source", "mean", "target", "full", F.when(met, F.col("tilt")).when(inside, newton).otherwise(middle).alias("tilt"),
            low.alias("low"), high.alias("high"), met.alias("met")))
        if state.where("not met").isEmpty():
            break
        state = state.drop("met")
    else:
        raise ArithmeticError(f"the mix has not reached its targets after {MAX_STEPS} steps")
    return state.select("source", "mean", "full", F.round("tilt", 6).alias("tilt"))


def _rate(most: float) -> F.Column:
    exponent = F.col("tilt") * F.sqrt(F.col("size") / F.col("mean"))
    return F.least(F.lit(float(most)), F.exp(F.least(exponent, F.lit(50.0))))


def _running_total(rows: DataFrame, order: str, value: str) -> DataFrame:
    """Adds ``total``: the sum of ``value`` up to each row of its source, in ``order``.

    Rows are dealt by ranges of (source, order), so a large source is summed
    by many tasks, and each range adds what the earlier ones hold.
    """
    n = int(rows.sparkSession.conf.get("spark.sql.shuffle.partitions"))
    dealt = kept(rows.repartitionByRange(n, "source", order).select("*", F.spark_partition_id().alias("_range")))
    sums = dealt.groupBy("source", "_range").agg(F.sum(value).alias("_sum"))
    earlier = Window.partitionBy("source").orderBy("_range").rowsBetween(Window.unboundedPreceding, -1)
    sums = sums.select("source", "_range", F.coalesce(F.sum("_sum").over(earlier), F.lit(0)).alias("_before"))
    within = Window.partitionBy("source", "_range").orderBy(order, "row", "copy").rowsBetween(Window.unboundedPreceding, 0)
    return dealt.join(sums, ["source", "_range"]).withColumn(
        "total", F.col("_before") + F.sum(value).over(within)).drop("_before", "_range")


def _long_copies(rated: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``(row, due)``: copies of the documents that hold at least ``LONG_SHARE`` of their source's words.

    From the longest down, each is rounded with what the longer ones left
    over or took too much, so that shorter ones can still make up the rest.
    A source has at most ``1 / LONG_SHARE`` such documents.
    """
    long = rated.join(targets, "source").where(F.col("size") >= LONG_SHARE * F.col("source_size"))
    long = long.repartition("source", "target")  # a large source's other rows stay spread over tasks
    lists = long.groupBy("source", "target").agg(
        F.sort_array(F.collect_list(F.struct("size", "row", "rate")), asc=False).alias("documents"))
    start = F.struct(F.lit(0.0).alias("owed"), F.col("target").cast("double").alias("room"),
                     F.array().cast("array<struct<row:bigint,due:bigint>>").alias("picks"))

    def step(state: F.Column, document: F.Column) -> F.Column:
        size = document["size"]
        wanted = F.floor(document["rate"] + state["owed"] / size + 0.5)
        due = F.greatest(F.lit(0).cast("long"), F.least(F.lit(most).cast("long"), wanted, F.floor(state["room"] / size)))
        return F.struct((state["owed"] + (document["rate"] - due) * size).alias("owed"),
                        (state["room"] - due * size).alias("room"),
                        F.concat(state["picks"], F.array(F.struct(document["row"].alias("row"), due.alias("due")))).alias("picks"))

    return lists.select(F.explode(F.aggregate("documents", start, step)["picks"]).alias("pick")).select("pick.*")


def _rounded(rated: DataFrame, targets: DataFrame, most: int) -> DataFrame:
    """``(row, copies)``: whole copies whose words come as near each target as documents allow.

    Each possible copy of a document has a place in its source's queue: the
    amount by which all rates would have to rise before rounding, with a
    fixed offset per document, yields it.  The copies due of long documents
    come first, their others last.  Copies are taken in that order until the
    next would exceed the target; those behind it that still fit queue again,
    until none fits.
    """
    queue = rated.join(_long_copies(rated, targets, most), "row", "left").select(
        "source", "row", "size", F.explode(F.sequence(F.lit(1), F.lit(most))).alias("copy"), "rate", "offset", "due")
    shift = F.when(F.col("copy") <= F.col("due"), -2.0 * most - 2).when(F.col("due").isNotNull(), 2.0 * most + 2).otherwise(0.0)
    queue = kept(queue.select("source", "row", "size", "copy", (F.col("copy") - F.col("rate") - F.col("offset") + shift).alias("place")))
    left = targets.select("source", (F.col("target") * (1 + 1e-12)).alias("room"))
    chosen = queue.limit(0).select("row")
    while True:
        fits = queue.join(left, "source").where("size <= room")
        if fits.isEmpty():
            return chosen.groupBy("row").agg(F.count("*").alias("copies"))
        queue = kept(_running_total(fits, "place", "size").withColumn("taken", F.col("total") <= F.col("room")))
        left = kept(queue.groupBy("source", "room").agg(F.sum(F.when(F.col("taken"), F.col("size"))).alias("used")).select(
            "source", (F.col("room") - F.coalesce("used", F.lit(0))).alias("room")))
        chosen = chosen.unionByName(queue.where("taken").select("row"))
        queue = queue.where("not taken").drop("room", "total", "taken")


def mix_sources(docs: DataFrame, weights: tuple[float, ...] = (3, 1, 2), share: float = 1.5, most: int = 2,
                text: str = "text", source: str = "source", key: str = "doc_id",
                row: str | None = None) -> DataFrame:
    """How often the mix takes every document.

    ``(doc_id, size, source_size, target, rate, copies, taken)``; sizes count
    words, and ``taken`` is size times copies.  Null and empty texts have size
    0 and are never taken.  Null is a source of its own.  Repeated rows are
    rounded each on its own.  Runs over equal tables give equal copies.
    ``row`` names a column of stored, unique row numbers; the result then has
    it too, so that rows can be told apart whose keys are null or repeat.
    """
    sizes = kept(docs.select(F.col(key).alias("key"), F.struct(F.col(source).alias("name")).alias("source"), F.coalesce(
        F.regexp_count(text, F.lit(WORD)), F.lit(0)).cast("long").alias("size"), (
            F.col(row) if row else F.monotonically_increasing_id()).alias("row")))
    targets = kept(source_targets(sizes, weights, share, most))
    filled = sizes.where("size > 0").join(tilts(sizes, targets, most), "source")
    offset = F.pmod(F.xxhash64("key", "size"), F.lit(1 << 30)) / (1 << 30)
    rated = kept(filled.select("source", "row", "size", F.when(F.col("full"), float(most)).otherwise(
        F.round(_rate(most), 6)).alias("rate"), offset.alias("offset")))
    copies = rated.select("row", "rate").join(_rounded(rated, targets, most), "row", "left")
    return sizes.join(targets, "source").join(copies, "row", "left").select(
        F.col("key").alias(key), "size", "source_size", "target", F.coalesce("rate", F.lit(0.0)).alias("rate"),
        F.coalesce("copies", F.lit(0)).cast("long").alias("copies"),
        (F.col("size") * F.coalesce("copies", F.lit(0))).cast("long").alias("taken"),
        *([F.col("row").alias(row)] if row else []))


def document_mix(spark: SparkSession, folder: str) -> DataFrame:
    """The mix of all documents: sources weigh 3, 1, 2 in turn and share 150% of all words, at most two copies each."""
    return mix_sources(spark.read.parquet(f"{folder}/documents.parquet"))
