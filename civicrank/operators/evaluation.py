"""Ranking evaluation of slates against held-out truth.

The evaluator accepts any slate table ``(batch_id, user_id, item_id, rank)``,
so published batches and freshly scored slates are measured the same way.
Relevance is binary.  Only the slate rows that hit a truth pair carry
metric mass, so hits are found with one join, numbered within their slate by
a window bounded by the slate length, and expanded to every cut-off k with a
literal array.  Users without hits score 0, so means over users are sums over
hit rows divided by the evaluable-user count; the full grid of (batch,
evaluable user, k) is built only for the per-user output, by exploding the
small list of batch ids and the cut-offs next to each evaluable user.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.functions.columns import safe_ratio
from civicrank.operators.features import attach
from civicrank.operators.frames import collect_bounded
from civicrank.operators.user_blocks import by_block, item_places, packed_users, slate_lengths

MAX_BATCHES = 100_000


def dedupe_slates(slates: DataFrame) -> DataFrame:
    """Published rows with exact repeats counted once."""
    return slates.dropDuplicates()


def ideal_dcg(m: Column) -> Column:
    """Sum of 1 / log2(r + 1) for r = 1..m (0 when m < 1)."""
    return F.when(m >= 1, F.aggregate(
        F.sequence(F.lit(1), m.cast("int")), F.lit(0.0),
        lambda acc, r: acc + F.lit(1.0) / F.log2(r.cast("double") + 1.0)
    )).otherwise(F.lit(0.0))


def truth_sizes(truth: DataFrame) -> DataFrame:
    """Evaluable users with the size of their truth set."""
    return truth.groupBy("user_id").agg(F.count(F.lit(1)).alias("n_rel"))


def batch_ids(slates: DataFrame) -> list[str]:
    rows = collect_bounded(slates.select("batch_id").distinct(), MAX_BATCHES, "batch list")
    return sorted(r.batch_id for r in rows)


def hit_metrics(slates: DataFrame, truth: DataFrame, ks: list[int]) -> DataFrame:
    """Metric numerators for every (batch, user, k) with at least one hit.

    Columns ``batch_id, user_id, k, hits, ap_sum, dcg, n_rel``.  A user with
    no hit at k scores 0 on every metric, so these rows carry all the mass.
    """
    kmax = max(ks)
    s = slates.select("batch_id", "user_id", "item_id", "rank").where(F.col("rank") <= kmax)
    hits = s.join(truth.select("user_id", "item_id"), ["user_id", "item_id"], "left_semi")
    w = Window.partitionBy("batch_id", "user_id").orderBy("rank") \
        .rangeBetween(Window.unboundedPreceding, Window.currentRow)
    hits = hits.withColumn("cum", F.count(F.lit(1)).over(w))
    ks_arr = F.array(*[F.lit(int(k)) for k in ks])
    per_k = hits.select("batch_id", "user_id", "rank", "cum", F.explode(ks_arr).alias("k")) \
        .where(F.col("rank") <= F.col("k"))
    agg = per_k.groupBy("batch_id", "user_id", "k").agg(
        F.count(F.lit(1)).alias("hits"),
        F.sum(F.col("cum") / F.col("rank")).alias("ap_sum"),
        F.sum(F.lit(1.0) / F.log2(F.col("rank").cast("double") + 1.0)).alias("dcg"),
    )
    # every hit is a truth pair, so its user has a truth size
    return agg.join(truth_sizes(truth), "user_id")


def _metrics(hits: Column, ap_sum: Column, dcg: Column) -> list[Column]:
    """Precision, recall, AP and NDCG from numerators and ``n_rel``, ``k`` columns."""
    m = F.least(F.col("n_rel"), F.col("k"))
    return [
        (hits / F.col("k")).alias("precision"),
        (hits / F.col("n_rel")).alias("recall"),
        (ap_sum / m).alias("ap"),
        (dcg / ideal_dcg(m)).alias("ndcg"),
    ]


def per_user_metrics(slates: DataFrame, truth: DataFrame, ks: list[int],
                     batches: list[str] | None = None) -> DataFrame:
    """Precision, recall, AP and NDCG at each k for every (batch, evaluable user).

    Users without a slate in a batch, or without hits, score 0.  Short
    slates keep divisor k.  The output is the whole (batch, user, k) grid;
    means over users do not need it (see ``metrics_k_sweep``).
    """
    if batches is None:
        batches = batch_ids(slates)
    ks_arr = F.array(*[F.lit(int(k)) for k in ks])
    hm = hit_metrics(slates, truth, ks).drop("n_rel")
    grid = truth_sizes(truth).select(
        "user_id", "n_rel",
        F.explode(F.array(*[F.lit(b) for b in batches]) if batches else F.array().cast("array<string>"))
        .alias("batch_id"),
    ).select("batch_id", "user_id", "n_rel", F.explode(ks_arr).alias("k"))
    g = grid.join(hm, ["batch_id", "user_id", "k"], "left")
    return g.select("batch_id", "user_id", F.col("k").cast("int"),
                    *_metrics(F.coalesce("hits", F.lit(0)).cast("double"),
                              F.coalesce("ap_sum", F.lit(0.0)), F.coalesce("dcg", F.lit(0.0))))


def metrics_k_sweep(slates: DataFrame, truth: DataFrame, ks: list[int],
                    batches: list[str] | None = None) -> DataFrame:
    """Unweighted means over evaluable users per (batch, k), 6 decimals.

    Users without hits score 0, so each mean is the sum over hit rows
    divided by the number of evaluable users; the (batch, user, k) grid is
    never built.  No rows when there are no evaluable users.
    """
    if batches is None:
        batches = batch_ids(slates)
    hm = hit_metrics(slates, truth, ks)
    sums = hm.select("batch_id", "k", *_metrics(F.col("hits").cast("double"), F.col("ap_sum"), F.col("dcg"))) \
        .groupBy("batch_id", "k").agg(*[F.sum(c).alias(c) for c in ("precision", "recall", "ap", "ndcg")])
    n_eval = truth.select("user_id").distinct().agg(F.count(F.lit(1)).alias("n_eval_users"))
    batch_arr = F.array(*[F.lit(b) for b in batches]) if batches else F.array().cast("array<string>")
    grid = n_eval.where(F.col("n_eval_users") > 0).select(
        "n_eval_users", F.explode(batch_arr).alias("batch_id")) \
        .select("batch_id", "n_eval_users", F.explode(F.array(*[F.lit(int(k)) for k in ks])).alias("k"))
    j = grid.join(sums, ["batch_id", "k"], "left")
    n = F.col("n_eval_users")

    def mean(c: str) -> Column:
        return F.round(F.coalesce(F.col(c), F.lit(0.0)) / n, 6)

    return j.select("batch_id", F.col("k").cast("int"), n.cast("long").alias("n_eval_users"),
                    mean("precision").alias("precision"), mean("recall").alias("recall"),
                    mean("ap").alias("map"), mean("ndcg").alias("ndcg"))


def catalogue_coverage(slates: DataFrame, train: DataFrame, k: int = 10,
                       users: DataFrame | None = None) -> DataFrame:
    """Distinct programs in top-k rows over distinct train programs, per batch."""
    s = slates.where(F.col("rank") <= k)
    if users is not None:
        s = s.join(users.select("user_id"), "user_id", "left_semi")
    n_items = train.agg(F.count_distinct("item_id").alias("n_items"))
    per = s.groupBy("batch_id").agg(F.count_distinct("item_id").alias("n_recommended"))
    j = per.withColumn("_one", F.lit(1)).join(F.broadcast(n_items.withColumn("_one", F.lit(1))), "_one")
    return j.select("batch_id", F.col("n_recommended").cast("long"), F.col("n_items").cast("long"),
                    safe_ratio("n_recommended", "n_items", 6).alias("coverage"))


def intra_list_diversity(slates: DataFrame, content_items: DataFrame, k: int = 10) -> DataFrame:
    """1 - share of equal-category pairs among a slate's top-k train programs.

    With one-hot category vectors the cosine of two programs is 1 when their
    categories match and 0 otherwise, so the mean pairwise cosine is the
    share of matching pairs: sum over categories of n_c (n_c - 1) / 2, over
    n (n - 1) / 2.  Two aggregations replace the pairwise comparison.
    """
    s = slates.where(F.col("rank") <= k).select("batch_id", "user_id", "item_id")
    s = s.join(content_items.select("item_id", "category"), "item_id", "inner")
    per_cat = s.groupBy("batch_id", "user_id", "category").agg(F.count(F.lit(1)).alias("nc"))
    per = per_cat.groupBy("batch_id", "user_id").agg(
        F.sum("nc").alias("n"), F.sum(F.col("nc") * (F.col("nc") - 1) / 2).alias("same"))
    n = F.col("n")
    div = F.when(n < 2, F.lit(0.0)).otherwise(F.lit(1.0) - F.col("same") / (n * (n - 1) / 2))
    return per.select("batch_id", "user_id", div.alias("diversity"))


def vector_diversity(slates: DataFrame, vectors: DataFrame, k: int = 10) -> DataFrame:
    """1 - mean pairwise cosine of a slate's top-k programs, for any vectors (``item_id, factors array<double>``).

    The squared length of the sum of unit vectors holds the cosines of all
    ordered pairs besides one 1 for each vector, so a sum per slate and
    dimension replaces the comparison of pairs.  Zero vectors have cosine 0;
    programs without a vector are skipped; slates with fewer than two others
    have diversity 0.
    """
    rows = slates.where(F.col("rank") <= k).select(
        F.struct("batch_id", "user_id").alias("user_id"), "item_id", F.lit(1.0).alias("confidence"))
    packed = packed_users(rows)
    kind = packed.schema["user_id"].dataType.simpleString()
    sums = by_block(packed, item_places(packed), vectors, slate_lengths, f"user_id {kind}, n long, filled long, square double")
    cosines = (F.col("square") - F.col("filled")) / (F.col("n") * (F.col("n") - 1))
    found = sums.where("n > 1").select("user_id.*", (1 - cosines).alias("diversity"))
    return slate_users(slates).join(found, ["batch_id", "user_id"], "left").select(
        "batch_id", "user_id", F.coalesce("diversity", F.lit(0.0)).alias("diversity"))


def slate_users(slates: DataFrame) -> DataFrame:
    """Every (batch, user) that has a slate, to keep users with no train programs."""
    return slates.select("batch_id", "user_id").distinct()


def diversity_of_all_slates(slates: DataFrame, content_items: DataFrame, k: int = 10) -> DataFrame:
    """Diversity for every slate, 0 for slates without two train programs."""
    d = intra_list_diversity(slates, content_items, k)
    return slate_users(slates).join(d, ["batch_id", "user_id"], "left") \
        .select("batch_id", "user_id", F.coalesce("diversity", F.lit(0.0)).alias("diversity"))


def _slice_means(slates: DataFrame, truth: DataFrame, users: DataFrame, k: int, batches: list[str]) -> DataFrame:
    """Mean metrics at k per (batch, slice) for ``users``, which names each user's ``slice``.

    Users without hits score 0, so only hit rows are summed; the users of a
    slice are counted once and added next to each batch.
    """
    names = ["precision", "recall", "ap", "ndcg"]
    scores = hit_metrics(slates, truth, [k]).select(
        "batch_id", "user_id", *_metrics(F.col("hits").cast("double"), F.col("ap_sum"), F.col("dcg")))
    sums = scores.join(users, "user_id").select("batch_id", "slice", F.lit(0).cast("long").alias("n"), *names)
    sizes = users.groupBy("slice").agg(F.count(F.lit(1)).alias("n")).select(
        F.explode(F.lit(batches).cast("array<string>")).alias("batch_id"), "slice", "n", *[F.lit(0.0).alias(c) for c in names])
    total = sizes.unionByName(sums).groupBy("batch_id", "slice").agg(
        F.sum("n").alias("n_users"), *[F.sum(c).alias(c) for c in names])
    return total.select("batch_id", "slice", "n_users", *[F.round(F.col(c) / F.col("n_users"), 6).alias(c) for c in names])


def cold_start_slice(slates: DataFrame, history: DataFrame, truth: DataFrame, k: int = 10,
                     batches: list[str] | None = None) -> DataFrame:
    """Quality at k for evaluable users with history <= their 25th percentile.

    The percentile is exact with linear interpolation; Spark's
    ``percentile`` keeps one counter per distinct history size.
    """
    if batches is None:
        batches = batch_ids(slates)
    ev = truth.select("user_id").distinct().join(history, "user_id", "left") \
        .select("user_id", F.coalesce("history", F.lit(0)).alias("history"))
    thr = ev.agg(F.percentile("history", 0.25).alias("threshold"))
    cold = attach(ev, thr).where(F.col("history") <= F.col("threshold")).select("user_id", F.lit("cold").alias("slice"))
    grid = thr.select("threshold", F.explode(F.lit(batches).cast("array<string>")).alias("batch_id"))
    return grid.join(_slice_means(slates, truth, cold, k, batches), "batch_id", "left").select(
        "batch_id", F.col("threshold").cast("double"),
        F.coalesce("n_users", F.lit(0)).cast("long").alias("n_cold_users"), "precision", "recall", "ndcg")


def evaluate_slates(slates: DataFrame, truth: DataFrame, train: DataFrame, content_items: DataFrame,
                    params: Params = Params(), batches: list[str] | None = None):
    """Headline metrics, coverage and diversity per batch at the main k.

    Returns ``(summary, sweep)``, both from hit rows.
    """
    k = params.k
    if batches is None:
        batches = batch_ids(slates)
    sweep = metrics_k_sweep(slates, truth, params.eval_ks, batches)
    head = sweep.where(F.col("k") == k).select(
        "batch_id", "n_eval_users", F.col("precision").alias("precision_at_k"),
        F.col("recall").alias("recall_at_k"), F.col("map").alias("map_at_k"),
        F.col("ndcg").alias("ndcg_at_k"))
    eval_users = truth.select("user_id").distinct()
    cov = catalogue_coverage(slates, train, k, users=eval_users).select("batch_id", "coverage")
    div = intra_list_diversity(slates, content_items, k).join(eval_users, "user_id", "left_semi")
    n_eval = eval_users.agg(F.count(F.lit(1)).alias("_n_eval"))
    div_sum = div.groupBy("batch_id").agg(F.sum("diversity").alias("_div_sum"))
    summary = head.join(cov, "batch_id", "left").join(div_sum, "batch_id", "left")
    summary = summary.withColumn("_one", F.lit(1)).join(F.broadcast(n_eval.withColumn("_one", F.lit(1))), "_one")
    summary = summary.select(
        "batch_id", "n_eval_users", "precision_at_k", "recall_at_k", "map_at_k", "ndcg_at_k",
        F.coalesce("coverage", F.lit(0.0)).alias("coverage"),
        F.round(safe_ratio(F.coalesce("_div_sum", F.lit(0.0)), "_n_eval", None), 6).alias("diversity"),
    )
    return summary, sweep


def metrics_by_category(slates: DataFrame, truth: DataFrame, users: DataFrame, k: int = 10,
                        batches: list[str] | None = None) -> DataFrame:
    """Mean NDCG and recall at k by the user's preferred category."""
    if batches is None:
        batches = batch_ids(slates)
    ev = truth.select("user_id").distinct().join(
        users.select("user_id", F.col("preferred_category").alias("slice")), "user_id", "left")
    return _slice_means(slates, truth, ev, k, batches).select(
        "batch_id", F.col("slice").alias("preferred_category"), "n_users", "ndcg", "recall")


def evaluation_report(slates: DataFrame, truth: DataFrame, train: DataFrame, content_items: DataFrame,
                      history: DataFrame, batch: str, params: Params = Params()) -> DataFrame:
    """The measures of one batch as one table: all evaluable users at each cut-off, and the cold ones at the main k.

    Coverage and diversity are given for all users at the main k.  Without
    evaluable users there is nothing to measure, which is an error.
    """
    if truth.isEmpty():
        raise ValueError("no evaluable users: no held-out program and resident are both known from training")
    summary, sweep = evaluate_slates(slates, truth, train, content_items, params, [batch])
    wide = summary.select(F.lit(params.k).alias("k"), "coverage", "diversity")
    everyone = sweep.join(wide, "k", "left").select(
        F.lit("all").alias("slice"), "k", F.col("n_eval_users").alias("n_users"), "precision", "recall", "map", "ndcg",
        "coverage", "diversity")
    cold = cold_start_slice(slates, history, truth, params.k, [batch]).select(
        F.lit("cold").alias("slice"), F.lit(params.k).alias("k"), F.col("n_cold_users").alias("n_users"), "precision",
        "recall", "ndcg")
    return everyone.unionByName(cold, allowMissingColumns=True)


def seen_items_in_slates(slates: DataFrame, train: DataFrame) -> DataFrame:
    """Per batch: rows, rows recommending a train pair, users with such a row."""
    pairs = train.select("user_id", "item_id").withColumn("_seen", F.lit(True))
    j = slates.select("batch_id", "user_id", "item_id").join(pairs, ["user_id", "item_id"], "left")
    seen = F.col("_seen").isNotNull()
    return j.groupBy("batch_id").agg(
        F.count(F.lit(1)).alias("n_rows"),
        F.count_if(seen).alias("n_seen_rows"),
        F.count_distinct(F.when(seen, F.col("user_id"))).alias("n_users_with_seen"),
    ).select("batch_id", F.col("n_rows").cast("long"), F.col("n_seen_rows").cast("long"),
             F.col("n_users_with_seen").cast("long"))


# DuckDB statements giving the same rows as the operators above, used to test
# them.  ``{slates}`` produces deduplicated slates, ``{truth}`` the truth
# pairs, ``{per_user}`` the per-user metrics, ``{train}`` the train rows,
# ``{content}`` item_content and ``{users}`` user_features.
PER_USER_METRICS_SQL = """
WITH s AS ({slates}), t AS ({truth}),
rel AS (SELECT user_id, count(*) AS n_rel FROM t GROUP BY user_id),
b AS (SELECT DISTINCT batch_id FROM s),
ks AS (SELECT unnest([5, 10, 20]) AS k),
idcg AS (SELECT r AS m, sum(1.0 / log2(r + 1)) OVER (ORDER BY r) AS v FROM range(1, 21) x(r)),
h AS (SELECT s.batch_id, s.user_id, s.rank FROM s JOIN t USING (user_id, item_id) WHERE s.rank <= 20),
hc AS (SELECT *, count(*) OVER (PARTITION BY batch_id, user_id ORDER BY rank
                                RANGE BETWEEN UNBOUNDED PRECEDING AND CURRENT ROW) AS cum FROM h),
agg AS (SELECT hc.batch_id, hc.user_id, ks.k, count(*) AS hits, sum(cum / rank) AS ap_sum,
               sum(1.0 / log2(rank + 1)) AS dcg
        FROM hc JOIN ks ON hc.rank <= ks.k GROUP BY ALL),
g AS (SELECT b.batch_id, rel.user_id, rel.n_rel, ks.k FROM b, rel, ks)
SELECT g.batch_id, g.user_id, g.k::INTEGER AS k, coalesce(hits, 0) / g.k AS precision,
       coalesce(hits, 0) / n_rel AS recall, coalesce(ap_sum, 0) / least(n_rel, g.k) AS ap,
       coalesce(dcg, 0) / idcg.v AS ndcg
FROM g LEFT JOIN agg USING (batch_id, user_id, k) JOIN idcg ON idcg.m = least(n_rel, g.k)
"""

K_SWEEP_SQL = """
SELECT batch_id, k, count(*)::BIGINT, round(avg(precision), 6), round(avg(recall), 6),
       round(avg(ap), 6), round(avg(ndcg), 6)
FROM ({per_user}) GROUP BY batch_id, k
"""

COVERAGE_SQL = """
WITH n AS (SELECT count(DISTINCT item_id) AS ni FROM ({train}))
SELECT batch_id, count(DISTINCT item_id)::BIGINT AS nr, (SELECT ni FROM n)::BIGINT,
       CASE WHEN (SELECT ni FROM n) = 0 THEN 0.0 ELSE round(count(DISTINCT item_id) / (SELECT ni FROM n), 6) END
FROM ({slates}) WHERE rank <= 10 GROUP BY batch_id
"""

DIVERSITY_SQL = """
WITH s AS ({slates}), c AS (SELECT item_id, category FROM ({content}) x(item_id, category, content)),
r AS (SELECT s.batch_id, s.user_id, c.category FROM s JOIN c USING (item_id) WHERE s.rank <= 10),
pc AS (SELECT batch_id, user_id, category, count(*) AS nc FROM r GROUP BY ALL),
pu AS (SELECT batch_id, user_id, sum(nc) AS n, sum(nc * (nc - 1) / 2) AS same FROM pc GROUP BY ALL)
SELECT u.batch_id, u.user_id,
       CASE WHEN coalesce(n, 0) < 2 THEN 0.0 ELSE 1.0 - same / (n * (n - 1) / 2) END
FROM (SELECT DISTINCT batch_id, user_id FROM s) u LEFT JOIN pu USING (batch_id, user_id)
"""

COLD_SLICE_SQL = """
WITH pu AS (SELECT * FROM ({per_user}) WHERE k = 10),
hist AS (SELECT user_id, count(*) AS h FROM ({train}) GROUP BY user_id),
ev AS (SELECT DISTINCT t.user_id, coalesce(hist.h, 0) AS h FROM ({truth}) t LEFT JOIN hist USING (user_id)),
thr AS (SELECT quantile_cont(h, 0.25) AS th FROM ev),
cold AS (SELECT user_id FROM ev, thr WHERE h <= th),
agg AS (SELECT batch_id, count(*) AS n, round(avg(precision), 6) AS p, round(avg(recall), 6) AS r,
               round(avg(ndcg), 6) AS nd FROM pu JOIN cold USING (user_id) GROUP BY batch_id)
SELECT b.batch_id, (SELECT th FROM thr)::DOUBLE, coalesce(n, 0)::BIGINT, p, r, nd
FROM (SELECT DISTINCT batch_id FROM pu) b LEFT JOIN agg USING (batch_id)
"""

BY_CATEGORY_SQL = """
SELECT pu.batch_id, u.preferred_category, count(*)::BIGINT, round(avg(ndcg), 6), round(avg(recall), 6)
FROM ({per_user}) pu LEFT JOIN (SELECT * FROM ({users}) x(user_id, a, b, c2, d, e, f, g, preferred_category)) u
USING (user_id) WHERE pu.k = 10 GROUP BY pu.batch_id, u.preferred_category
"""

SEEN_SQL = """
WITH t AS (SELECT user_id, item_id FROM ({train}))
SELECT p.batch_id, count(*)::BIGINT, count(t.user_id)::BIGINT,
       count(DISTINCT CASE WHEN t.user_id IS NOT NULL THEN p.user_id END)::BIGINT
FROM published_slates p LEFT JOIN t USING (user_id, item_id) GROUP BY p.batch_id
"""

POST_SCORING_SQL = """
WITH d AS (SELECT DISTINCT * FROM published_slates),
cat AS (SELECT DISTINCT item_id FROM catalogue),
made AS (SELECT batch_id, min(generated_at) AS made FROM published_slates GROUP BY batch_id),
el AS (SELECT batch_id, count(DISTINCT v.user_id) AS e FROM made LEFT JOIN ({valid}) v ON received_at <= made GROUP BY batch_id),
ps AS (SELECT batch_id, user_id, count(*) AS c FROM d GROUP BY ALL),
b1 AS (SELECT batch_id, count(*) FILTER (WHERE c < 20) AS short, count(*) AS users FROM ps GROUP BY batch_id),
b2 AS (SELECT batch_id, count(*) FILTER (WHERE item_id NOT IN (SELECT item_id FROM cat)) AS orphans,
              count(DISTINCT item_id) AS items FROM d GROUP BY batch_id),
b3 AS (SELECT batch_id, count(*) - count(DISTINCT (user_id, item_id)) AS dups FROM published_slates GROUP BY batch_id),
j AS (SELECT * FROM b1 JOIN b2 USING (batch_id) JOIN b3 USING (batch_id)),
cov AS (SELECT batch_id, round(items / greatest(1, (SELECT count(*) FROM cat)), 6) AS cv FROM j)
SELECT batch_id, 'slate_completeness', 'WARN', short::DOUBLE, true FROM j
UNION ALL SELECT batch_id, 'scoring_completeness', 'BLOCK', users::DOUBLE, users >= (SELECT e FROM el WHERE el.batch_id = j.batch_id) FROM j
UNION ALL SELECT batch_id, 'recommendation_reference_integrity', 'BLOCK', orphans::DOUBLE, orphans = 0 FROM j
UNION ALL SELECT batch_id, 'no_duplicate_items_in_slate', 'BLOCK', dups::DOUBLE, dups = 0 FROM j
UNION ALL SELECT batch_id, 'catalogue_coverage_floor', 'WARN', cv::DOUBLE, cv >= 0.05 FROM cov
"""
