"""Reports on what residents do: slate experiments, the feedback loop and drift.

Each report first reduces the log to one row per resident, pair or value
(combined before the shuffle), so busy residents and hot programs cost no
more than others in the later steps.
"""

from __future__ import annotations

from pyspark.sql import Column, DataFrame, Window
from pyspark.sql import functions as F

from civicrank.functions.columns import utc_date_of_epoch
from civicrank.operators.ranking import with_category

CONTROL = "control"


def signed_in_events(events: DataFrame) -> DataFrame:
    """Events of known residents, each delivery counted once."""
    return events.where("user_id is not null").dropDuplicates(["event_id"])


def slate_experiment_kpis(events: DataFrame) -> DataFrame:
    """Click-through and registration of each arm, per channel and overall (channel '').

    Residents seen in more than one arm are left out.  Lifts compare with the
    control arm of the same channel; a ratio without a divisor is null.
    """
    counts = {f"n_{action}": F.count_if(F.col("action") == action) for action in ("shown", "opened", "registered")}
    per_channel = signed_in_events(events).where("arm is not null").groupBy(
        "user_id", "arm", F.coalesce(F.lower(F.trim("channel")), F.lit("")).alias("channel")).agg(
        *[c.alias(name) for name, c in counts.items()])
    mixed = per_channel.groupBy("user_id").agg(F.min("arm").alias("low"), F.max("arm").alias("high")).where("low != high")
    residents = per_channel.join(mixed, "user_id", "left_anti").select(
        "user_id", "arm", *counts, F.explode(F.array_distinct(F.array(F.lit(""), "channel"))).alias("channel")).groupBy(
        "channel", "arm", "user_id").agg(*[F.sum(c).alias(c) for c in counts])
    arms = residents.groupBy("channel", "arm").agg(
        F.count(F.lit(1)).alias("n_residents"), *[F.sum(c).alias(c) for c in counts],
        F.count_if(F.col("n_registered") > 0).alias("registrants")).select(
        "*", F.try_divide("n_opened", "n_shown").alias("ctr"),
        F.try_divide("registrants", "n_residents").alias("registration_rate"))

    def lift(rate: str) -> Column:
        control = F.max(F.when(F.col("arm") == CONTROL, F.col(rate))).over(Window.partitionBy("channel"))
        return F.try_divide(F.col(rate), control) - 1

    return arms.select("channel", "arm", "n_residents", *counts, "ctr", "registration_rate",
                       lift("ctr").alias("ctr_lift"), lift("registration_rate").alias("registration_lift"))


def feedback_loop_share(events: DataFrame, items: DataFrame) -> DataFrame:
    """Per category, registrations that came after the program was shown to the same resident."""
    known = signed_in_events(events)
    shown = known.where("action = 'shown'").groupBy("user_id", "item_id").agg(F.min("occurred_at").alias("first_shown"))
    registered = known.where("action = 'registered'").select("user_id", "item_id", "occurred_at")
    follows = F.col("first_shown") <= F.col("occurred_at")
    per_item = registered.join(shown, ["user_id", "item_id"], "left").groupBy("item_id").agg(
        F.count(F.lit(1)).alias("n"), F.count_if(follows).alias("after"))
    return with_category(per_item, items).groupBy("category").agg(
        F.sum("n").alias("n_registered"), F.sum("after").alias("n_after_slate")).withColumn(
        "share", F.col("n_after_slate") / F.col("n_registered"))


def engagement_drift_by_month(clean: DataFrame, items: DataFrame) -> DataFrame:
    """Distance of each month's scores, categories and programs from those of all earlier months.

    The distance of two distributions is the sum of what the month's shares
    exceed the earlier ones by; values missing in the month add nothing to
    it, so no grid of months and values is built.
    """
    month = F.trunc(utc_date_of_epoch("timestamp"), "month")
    cells = with_category(clean.groupBy(month.alias("month"), "item_id", "rating").agg(F.count(F.lit(1)).alias("n")), items)
    values = F.create_map(F.lit("rating"), F.col("rating").cast("string"), F.lit("category"), F.col("category"),
                          F.lit("program"), F.col("item_id").cast("string"))
    counts = cells.select("month", "n", F.explode(values).alias("feature", "value")).groupBy(
        "feature", "value", "month").agg(F.sum("n").alias("n"))

    def earlier(*group: str) -> Column:
        before = Window.partitionBy(*group).orderBy("month").rowsBetween(Window.unboundedPreceding, -1)
        return F.coalesce(F.sum("n").over(before), F.lit(0))

    counts = counts.withColumn("before", earlier("feature", "value"))
    months = cells.groupBy("month").agg(F.sum("n").alias("n"), F.lit(0).alias("_all")).select(
        "month", F.col("n").alias("n_rows"), earlier("_all").alias("n_before"))
    excess = F.greatest(F.col("n") / F.col("n_rows") - F.try_divide("before", "n_before"), F.lit(0.0))
    return counts.join(months, "month").groupBy("month", "feature", "n_rows", "n_before").agg(
        F.sum(excess).alias("drift")).select(
        "month", "feature", "n_rows", "n_before", F.when(F.col("n_before") > 0, F.least("drift", F.lit(1.0))).alias("drift"))


# DuckDB statements giving the same rows as the reports above; ``{items}``
# produces catalogue_items, ``{clean}`` clean_interactions.
EXPERIMENT_KPIS_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) *, lower(trim(channel, ' ')) AS ch FROM slate_events
           WHERE user_id IS NOT NULL AND arm IS NOT NULL),
one AS (SELECT user_id FROM e GROUP BY user_id HAVING count(DISTINCT arm) = 1),
x AS (SELECT ch AS channel, e.* EXCLUDE (channel, ch) FROM e SEMI JOIN one USING (user_id) WHERE ch <> ''
      UNION ALL SELECT '' AS channel, e.* EXCLUDE (channel, ch) FROM e SEMI JOIN one USING (user_id)),
a AS (SELECT channel, arm, count(DISTINCT user_id) AS residents,
             count(*) FILTER (action = 'shown') AS shown, count(*) FILTER (action = 'opened') AS opened,
             count(*) FILTER (action = 'registered') AS registered,
             count(DISTINCT user_id) FILTER (action = 'registered') AS registrants FROM x GROUP BY ALL),
r AS (SELECT *, opened / nullif(shown, 0) AS ctr, registrants / residents AS rate FROM a)
SELECT r.channel, r.arm, r.residents, r.shown, r.opened, r.registered, r.ctr, r.rate,
       r.ctr / nullif(c.ctr, 0) - 1, r.rate / nullif(c.rate, 0) - 1
FROM r LEFT JOIN r c ON c.channel = r.channel AND c.arm = 'control'
"""

FEEDBACK_LOOP_SQL = """
WITH e AS (SELECT DISTINCT ON (event_id) * FROM slate_events WHERE user_id IS NOT NULL),
r AS (SELECT e.*, EXISTS (SELECT 1 FROM e s WHERE s.action = 'shown' AND s.user_id = e.user_id
                          AND s.item_id = e.item_id AND s.occurred_at <= e.occurred_at) AS after
      FROM e WHERE action = 'registered')
SELECT coalesce(i.category, 'unknown') AS c, count(*), count(*) FILTER (after), count(*) FILTER (after) / count(*)
FROM r LEFT JOIN ({items}) i USING (item_id) GROUP BY c
"""

ENGAGEMENT_DRIFT_SQL = """
WITH c AS (SELECT date_trunc('month', make_timestamp(x.timestamp * 1000000))::DATE AS month, x.rating::VARCHAR AS rating,
                  coalesce(i.category, 'unknown') AS category, x.item_id::VARCHAR AS program
           FROM ({clean}) x(user_id, item_id, rating, timestamp) LEFT JOIN ({items}) i USING (item_id)),
l AS (UNPIVOT c ON rating, category, program INTO NAME feature VALUE v),
m AS (SELECT DISTINCT month, feature FROM l),
n AS (SELECT m.month, m.feature, l.v, count(*) FILTER (l.month = m.month) AS n, count(*) FILTER (l.month < m.month) AS b
      FROM m JOIN l ON l.feature = m.feature AND l.month <= m.month GROUP BY ALL),
t AS (SELECT *, sum(n) OVER w AS tn, sum(b) OVER w AS tb FROM n WINDOW w AS (PARTITION BY month, feature))
SELECT month, feature, tn::BIGINT, tb::BIGINT, CASE WHEN tb > 0 THEN sum(abs(n / tn - b / nullif(tb, 0))) / 2 END
FROM t GROUP BY month, feature, tn, tb
"""
