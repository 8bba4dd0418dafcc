"""Input quality: seven named checks, the gate, clean rows and quarantined rows.

Every check sees the same raw rows, and a row is dropped if any check flags
it.  Rather than scanning once per check, the gate groups identical rows once
(``groupBy`` over the four value columns, combined map-side, so a huge group
of copies collapses before the shuffle), flags each distinct row once and
aggregates all counts in a single pass.  Clean rows are the valid distinct
rows; quarantined rows are joined back only for the small set of flagged or
repeated groups.
"""

from __future__ import annotations

from dataclasses import dataclass

from pyspark.sql import Column, DataFrame, SparkSession
from pyspark.sql import functions as F
from pyspark.sql import types as T

from civicrank.config import Params
from civicrank.functions.columns import (
    rating_as_long,
    rating_is_valid,
    safe_ratio,
    timestamp_is_valid,
)
from civicrank.operators.catalogue import catalogue_ids, catalogue_items
from civicrank.operators.frames import join_single_rows
from civicrank.sources.sinks import write_json_report

REQUIRED_COLUMNS = ["user_id", "item_id", "rating", "timestamp"]
KEY = REQUIRED_COLUMNS

# Report names and severities of the seven input checks, in report order.
SCHEMA = ("schema_validation", "BLOCK")
MIN_ROWS = ("minimum_volume", "BLOCK")
MISSING_IDS = ("missing_identifiers", "BLOCK")
INVALID_RATINGS = ("invalid_interaction_values", "BLOCK")
INVALID_TIMESTAMPS = ("invalid_timestamps", "WARN")
ORPHANS = ("reference_integrity", "BLOCK")
DUPLICATES = ("duplicate_records", "WARN")

# Reason codes attached to quarantined rows.
REASON_MISSING = "missing_identifier"
REASON_RATING = "invalid_rating"
REASON_TIMESTAMP = "invalid_timestamp"
REASON_ORPHAN = "orphan_item"
REASON_DUPLICATE = "duplicate"

CHECK_SCHEMA = T.StructType([
    T.StructField("name", T.StringType()),
    T.StructField("severity", T.StringType()),
    T.StructField("passed", T.BooleanType()),
    T.StructField("n_violations", T.LongType()),
    T.StructField("n_total", T.LongType()),
    T.StructField("violation_fraction", T.DoubleType()),
])


class DataQualityError(RuntimeError):
    """Raised after the report is written when a blocking check failed."""


def check_row(name_sev: tuple[str, str], n_violations: Column, n_total: Column,
              max_fraction: float | None = None, passed: Column | None = None) -> Column:
    """One report row as a struct; ``passed`` defaults to fraction <= threshold."""
    name, severity = name_sev
    frac = safe_ratio(n_violations, n_total, 6)
    if passed is None:
        exact = safe_ratio(n_violations, n_total, None)
        passed = F.lit(True) if max_fraction is None else (exact <= F.lit(max_fraction))
    return F.struct(
        F.lit(name).alias("name"),
        F.lit(severity).alias("severity"),
        passed.alias("passed"),
        n_violations.cast("long").alias("n_violations"),
        n_total.cast("long").alias("n_total"),
        frac.alias("violation_fraction"),
    )


def rows_of(df_one_row: DataFrame, structs: list[Column]) -> DataFrame:
    """Turn report structs computed over a one-row frame into report rows."""
    return df_one_row.select(F.inline(F.array(*structs)))


# ----------------------------------------------------------------- checks


def check_schema(spark: SparkSession, ratings: DataFrame) -> DataFrame:
    """Required columns that are absent; values are not inspected."""
    missing = sum(1 for c in REQUIRED_COLUMNS if c not in ratings.columns)
    n = len(REQUIRED_COLUMNS)
    row = (SCHEMA[0], SCHEMA[1], missing == 0, missing, n, round(missing / n, 6))
    return spark.createDataFrame([row], CHECK_SCHEMA)


def check_min_rows(ratings: DataFrame, min_rows: int = 1000) -> DataFrame:
    agg = ratings.agg(F.count(F.lit(1)).alias("n"))
    v = F.greatest(F.lit(0), F.lit(min_rows) - F.col("n"))
    return rows_of(agg, [check_row(MIN_ROWS, v, F.col("n"), passed=F.col("n") >= min_rows)])


def missing_id(c_user="user_id", c_item="item_id") -> Column:
    return F.col(c_user).isNull() | F.col(c_item).isNull()


def check_missing_ids(ratings: DataFrame, max_fraction: float = 0.01) -> DataFrame:
    agg = ratings.agg(F.count(F.lit(1)).alias("n"), F.count_if(missing_id()).alias("v"))
    return rows_of(agg, [check_row(MISSING_IDS, F.col("v"), F.col("n"), max_fraction)])


def check_ratings(ratings: DataFrame, params: Params = Params()) -> DataFrame:
    bad = ~rating_is_valid("rating", params.rating_min, params.rating_max)
    agg = ratings.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("v"))
    return rows_of(agg, [check_row(INVALID_RATINGS, F.col("v"), F.col("n"),
                                   params.max_invalid_rating_fraction)])


def check_timestamps(ratings: DataFrame, params: Params = Params()) -> DataFrame:
    bad = ~timestamp_is_valid("timestamp", params.timestamp_cutoff)
    agg = ratings.agg(F.count(F.lit(1)).alias("n"), F.count_if(bad).alias("v"))
    return rows_of(agg, [check_row(INVALID_TIMESTAMPS, F.col("v"), F.col("n"))])


def check_orphans(ratings: DataFrame, catalogue: DataFrame, max_fraction: float = 0.05) -> DataFrame:
    """Rows whose program is null or absent from the catalogue.

    Rows are first counted per program (combined map-side), so the join with
    the catalogue sees one row per distinct program however hot it is.
    """
    per_item = ratings.groupBy("item_id").agg(F.count(F.lit(1)).alias("n"))
    known = catalogue_ids(catalogue).withColumn("_known", F.lit(True))
    flagged = per_item.join(known, "item_id", "left")
    agg = flagged.agg(
        F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
        F.coalesce(F.sum(F.when(F.col("_known").isNull(), F.col("n"))), F.lit(0)).alias("v"),
    )
    return rows_of(agg, [check_row(ORPHANS, F.col("v"), F.col("n"), max_fraction)])


def check_duplicates(ratings: DataFrame) -> DataFrame:
    """Copies beyond the first of rows equal on the four value columns."""
    groups = ratings.groupBy(*KEY).agg(F.count(F.lit(1)).alias("n"))
    agg = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("n"),
                     F.coalesce(F.sum(F.col("n") - 1), F.lit(0)).alias("v"))
    return rows_of(agg, [check_row(DUPLICATES, F.col("v"), F.col("n"))])


# ------------------------------------------------------------ shared pass


def flagged_groups(ratings: DataFrame, catalogue: DataFrame, params: Params,
                   with_first_row: bool = False, known_ids: DataFrame | None = None) -> DataFrame:
    """Distinct value rows with their copy count and one flag per rule.

    Columns: the four value columns, ``n`` (copies), optionally ``first_rid``
    (smallest ``_rid`` among the copies), and boolean ``missing``,
    ``bad_rating``, ``bad_ts``, ``orphan`` and ``valid``.  ``known_ids``
    (distinct non-null catalogue ids) may be passed by callers that flag many
    batches against one catalogue.
    """
    aggs = [F.count(F.lit(1)).alias("n")]
    if with_first_row:
        aggs.append(F.min("_rid").alias("first_rid"))
    groups = ratings.groupBy(*KEY).agg(*aggs)
    ids = known_ids if known_ids is not None else catalogue_ids(catalogue)
    known = ids.withColumn("_known", F.lit(True))
    g = groups.join(known, "item_id", "left")
    g = g.select(
        *KEY, *[c for c in ["n", "first_rid"] if c in groups.columns],
        missing_id().alias("missing"),
        (~rating_is_valid("rating", params.rating_min, params.rating_max)).alias("bad_rating"),
        (~timestamp_is_valid("timestamp", params.timestamp_cutoff)).alias("bad_ts"),
        F.col("_known").isNull().alias("orphan"),
    )
    valid = ~(F.col("missing") | F.col("bad_rating") | F.col("bad_ts") | F.col("orphan"))
    return g.withColumn("valid", valid)


def quality_checks_from_groups(spark: SparkSession, ratings: DataFrame, groups: DataFrame,
                               params: Params) -> DataFrame:
    """All seven report rows, the six counted ones from one aggregation."""
    n = F.col("n")
    agg = groups.agg(
        F.coalesce(F.sum(n), F.lit(0)).alias("rows"),
        F.coalesce(F.sum(F.when(F.col("missing"), n)), F.lit(0)).alias("missing"),
        F.coalesce(F.sum(F.when(F.col("bad_rating"), n)), F.lit(0)).alias("bad_rating"),
        F.coalesce(F.sum(F.when(F.col("bad_ts"), n)), F.lit(0)).alias("bad_ts"),
        F.coalesce(F.sum(F.when(F.col("orphan"), n)), F.lit(0)).alias("orphan"),
        F.coalesce(F.sum(n - 1), F.lit(0)).alias("dups"),
    )
    rows = F.col("rows")
    counted = rows_of(agg, [
        check_row(MIN_ROWS, F.greatest(F.lit(0), F.lit(params.min_rows) - rows), rows,
                  passed=rows >= params.min_rows),
        check_row(MISSING_IDS, F.col("missing"), rows, params.max_null_id_fraction),
        check_row(INVALID_RATINGS, F.col("bad_rating"), rows, params.max_invalid_rating_fraction),
        check_row(INVALID_TIMESTAMPS, F.col("bad_ts"), rows),
        check_row(ORPHANS, F.col("orphan"), rows, params.max_orphan_fraction),
        check_row(DUPLICATES, F.col("dups"), rows),
    ])
    return check_schema(spark, ratings).unionByName(counted)


def clean_from_groups(groups: DataFrame) -> DataFrame:
    """One row per valid distinct value row, ids and time as given, score truncated."""
    return groups.where("valid").select(
        F.col("user_id").cast("long"), F.col("item_id").cast("long"),
        rating_as_long("rating").alias("rating"), F.col("timestamp").cast("long"),
    )


def clean_interactions(ratings: DataFrame, catalogue: DataFrame, params: Params = Params()) -> DataFrame:
    """Rows that pass every input check, one copy each, typed as integers."""
    return clean_from_groups(flagged_groups(ratings.select(*KEY), catalogue, params))


def first_valid_receipts(ratings: DataFrame, catalogue: DataFrame, params: Params = Params()) -> DataFrame:
    """``(user_id, first_received)``: when the first valid row of each resident arrived."""
    valid = ratings.where(~missing_id() & rating_is_valid("rating", params.rating_min, params.rating_max)
                          & timestamp_is_valid("timestamp", params.timestamp_cutoff))
    return valid.join(catalogue_ids(catalogue), "item_id", "left_semi").groupBy("user_id").agg(
        F.min("received_at").alias("first_received"))


def rejected_interactions(ratings: DataFrame, catalogue: DataFrame, params: Params = Params()) -> DataFrame:
    """Every dropped row with all reasons that apply.

    Rows get a stable id from their position in the scan; the first copy of
    a group is the one with the smallest id.  Only groups that are invalid or
    repeated are joined back to the rows, which keeps that join small.
    """
    rows = ratings.withColumn("_rid", F.monotonically_increasing_id())
    groups = flagged_groups(rows, catalogue, params, with_first_row=True)
    return rejected_from_groups(rows, groups)


def rejected_from_groups(rows: DataFrame, groups: DataFrame) -> DataFrame:
    """Dropped rows of ``rows`` (with ``_rid``) given their flagged groups."""
    needed = groups.where(~F.col("valid") | (F.col("n") > 1))
    g = needed.select(*[F.col(c).alias(f"g_{c}") for c in KEY],
                      "first_rid", "missing", "bad_rating", "bad_ts", "orphan")
    cond = [rows[c].eqNullSafe(g[f"g_{c}"]) for c in KEY]
    j = rows.join(g, cond, "inner")
    dup = F.col("_rid") != F.col("first_rid")
    reasons = F.array_sort(F.array_compact(F.array(
        F.when(F.col("missing"), F.lit(REASON_MISSING)),
        F.when(F.col("bad_rating"), F.lit(REASON_RATING)),
        F.when(F.col("bad_ts"), F.lit(REASON_TIMESTAMP)),
        F.when(F.col("orphan"), F.lit(REASON_ORPHAN)),
        F.when(dup, F.lit(REASON_DUPLICATE)),
    )))
    return (
        j.select("user_id", "item_id", "rating", "timestamp", "received_at", reasons.alias("reasons"))
        .where(F.size("reasons") > 0)
    )


# ------------------------------------------------------------------- gate


@dataclass
class InputQuality:
    report: DataFrame
    clean: DataFrame
    rejected: DataFrame
    summary: dict


def run_input_quality(spark: SparkSession, ratings: DataFrame, catalogue: DataFrame,
                      params: Params = Params(), report_dir: str | None = None,
                      quarantine_dir: str | None = None, raise_on_block: bool = True) -> InputQuality:
    """Run all seven checks, write the report, quarantine rejects, then gate.

    The seven report rows are the only values brought to the driver.  When a
    blocking check fails, ``DataQualityError`` names every failed check, and
    it is raised only after the report has been written.
    """
    missing_cols = [c for c in REQUIRED_COLUMNS if c not in ratings.columns]
    if missing_cols:
        report = check_schema(spark, ratings)
        summary = {"rows_in": None, "rows_out": 0, "rows_dropped": None, "passed": False,
                   "checks": [r.asDict() for r in report.collect()]}
        write_json_report(spark, report_dir, "data_quality_input.json", summary)
        raise DataQualityError(f"failed blocking checks: {SCHEMA[0]} (missing {missing_cols})")

    rows = ratings.withColumn("_rid", F.monotonically_increasing_id())
    groups = flagged_groups(rows, catalogue, params, with_first_row=True).persist()
    report = quality_checks_from_groups(spark, ratings, groups, params)
    checks = [r.asDict() for r in report.collect()]
    counts = groups.agg(F.coalesce(F.sum("n"), F.lit(0)).alias("rows_in"),
                        F.count_if("valid").alias("rows_out")).first()
    failed = [c["name"] for c in checks if c["severity"] == "BLOCK" and not c["passed"]]
    summary = {
        "rows_in": int(counts["rows_in"]), "rows_out": int(counts["rows_out"]),
        "rows_dropped": int(counts["rows_in"] - counts["rows_out"]),
        "passed": not failed, "checks": checks,
    }
    write_json_report(spark, report_dir, "data_quality_input.json", summary)
    clean = clean_from_groups(groups)
    rejected = rejected_from_groups(rows, groups)
    if quarantine_dir is not None:
        rejected.write.mode("overwrite").parquet(quarantine_dir)
    if failed and raise_on_block:
        raise DataQualityError("failed blocking checks: " + ", ".join(failed))
    return InputQuality(report, clean, rejected, summary)


# -------------------------------------------------------------- profiling


def profile_interactions(ratings: DataFrame, catalogue_items_df: DataFrame) -> DataFrame:
    """Sizes, density and long-tail shape of the raw log, before validation.

    Only rows without a resident are dropped.  Medians and the 95th
    percentile are exact with linear interpolation; Spark's ``percentile``
    keeps one counter per distinct count value, which stays small because
    per-user and per-item counts repeat heavily.
    """
    r = ratings.where(F.col("user_id").isNotNull()).select("user_id", "item_id")
    per_user = r.groupBy("user_id").agg(F.count("item_id").alias("c"))
    per_item = r.where(F.col("item_id").isNotNull()).groupBy("item_id").agg(F.count(F.lit(1)).alias("c"))
    users = per_user.agg(
        F.count(F.lit(1)).alias("n_users"),
        F.percentile("c", 0.5).alias("median_interactions_per_user"),
        F.count_if(F.col("c") <= 2).alias("cold_start_users_lte2"),
    )
    items = per_item.agg(
        F.count(F.lit(1)).alias("n_items"),
        F.coalesce(F.sum("c"), F.lit(0)).alias("_with_item"),
        F.percentile("c", 0.5).alias("median_interactions_per_item"),
        F.percentile("c", 0.95).alias("p95_interactions_per_item"),
    )
    total = r.agg(F.count(F.lit(1)).alias("n_interactions"))
    cats = catalogue_items_df.agg(F.count_distinct("category").alias("catalogue_categories"))
    one = join_single_rows(users, items, total, cats)
    den = F.col("n_users") * F.col("n_items")
    return one.select(
        F.col("n_users").cast("long"), F.col("n_items").cast("long"),
        F.col("n_interactions").cast("long"),
        safe_ratio(F.col("n_interactions"), den, 6).alias("matrix_density"),
        F.col("median_interactions_per_user").cast("double"),
        F.col("median_interactions_per_item").cast("double"),
        F.col("p95_interactions_per_item").cast("double"),
        F.col("catalogue_categories").cast("long"),
        F.col("cold_start_users_lte2").cast("long"),
    )


def profile_from_tables(ratings: DataFrame, catalogue: DataFrame, genres: DataFrame,
                        params: Params = Params()) -> DataFrame:
    return profile_interactions(ratings, catalogue_items(catalogue, genres, params.n_genre_positions))


# DuckDB statements over the raw tables, giving the same rows as the Spark
# operators; used to test them.  ``{cutoff}`` is the latest valid event time.
_RATING_TEXT = r"regexp_replace(rating, '^\s+|\s+$', '', 'g')"
_RATING_OK = (
    f"coalesce(regexp_matches({_RATING_TEXT}, '^[+-]?(\\d+(\\.\\d*)?|\\.\\d+)([eE][+-]?\\d+)?$') "
    f"AND TRY_CAST({_RATING_TEXT} AS DOUBLE) BETWEEN 1 AND 5, false)"
)
_TS_OK = "coalesce(\"timestamp\" > 0 AND \"timestamp\" <= 1782950400, false)"

CLEAN_INTERACTIONS_SQL = f"""
SELECT user_id, item_id,
       CAST(trunc(TRY_CAST({_RATING_TEXT} AS DOUBLE)) AS BIGINT) AS rating, "timestamp"
FROM (SELECT DISTINCT user_id, item_id, rating, "timestamp" FROM ratings) r
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {_RATING_OK} AND {_TS_OK}
  AND item_id IN (SELECT item_id FROM catalogue)
"""

VALID_ROWS_SQL = f"""
SELECT user_id, received_at FROM ratings
WHERE user_id IS NOT NULL AND item_id IS NOT NULL AND {_RATING_OK} AND {_TS_OK} AND item_id IN (SELECT item_id FROM catalogue)
"""

INPUT_QUALITY_SQL = f"""
WITH f AS (
  SELECT user_id IS NULL OR item_id IS NULL AS missing,
         NOT {_RATING_OK} AS bad_rating,
         NOT {_TS_OK} AS bad_ts,
         item_id IS NULL OR item_id NOT IN (SELECT item_id FROM catalogue) AS orphan
  FROM ratings
), c AS (
  SELECT count(*) AS n, count(*) FILTER (WHERE missing) AS missing,
         count(*) FILTER (WHERE bad_rating) AS bad_rating,
         count(*) FILTER (WHERE bad_ts) AS bad_ts,
         count(*) FILTER (WHERE orphan) AS orphan,
         count(*) - (SELECT count(*) FROM (SELECT DISTINCT user_id, item_id, rating, "timestamp" FROM ratings)) AS dups
  FROM f
)
SELECT 'schema_validation', 'BLOCK', true, 0::BIGINT, 4::BIGINT, 0.0 FROM c
UNION ALL SELECT 'minimum_volume', 'BLOCK', n >= 1000, greatest(0, 1000 - n)::BIGINT, n::BIGINT,
  CASE WHEN n = 0 THEN 0.0 ELSE round(greatest(0, 1000 - n) / n, 6) END FROM c
UNION ALL SELECT 'missing_identifiers', 'BLOCK', missing / n <= 0.01, missing::BIGINT, n::BIGINT, round(missing / n, 6) FROM c
UNION ALL SELECT 'invalid_interaction_values', 'BLOCK', bad_rating / n <= 0.02, bad_rating::BIGINT, n::BIGINT, round(bad_rating / n, 6) FROM c
UNION ALL SELECT 'invalid_timestamps', 'WARN', true, bad_ts::BIGINT, n::BIGINT, round(bad_ts / n, 6) FROM c
UNION ALL SELECT 'reference_integrity', 'BLOCK', orphan / n <= 0.05, orphan::BIGINT, n::BIGINT, round(orphan / n, 6) FROM c
UNION ALL SELECT 'duplicate_records', 'WARN', true, dups::BIGINT, n::BIGINT, round(dups / n, 6) FROM c
"""

PROFILE_INTERACTIONS_SQL = """
WITH r AS (SELECT user_id, item_id FROM ratings WHERE user_id IS NOT NULL),
pu AS (SELECT user_id, count(item_id) AS c FROM r GROUP BY user_id),
pi AS (SELECT item_id, count(*) AS c FROM r WHERE item_id IS NOT NULL GROUP BY item_id),
cats AS (SELECT count(DISTINCT category) AS n FROM ({catalogue_items}))
SELECT (SELECT count(*) FROM pu)::BIGINT AS n_users,
       (SELECT count(*) FROM pi)::BIGINT AS n_items,
       (SELECT count(*) FROM r)::BIGINT AS n_interactions,
       round((SELECT count(*) FROM r) / ((SELECT count(*) FROM pu) * (SELECT count(*) FROM pi)), 6),
       (SELECT quantile_cont(c, 0.5) FROM pu), (SELECT quantile_cont(c, 0.5) FROM pi),
       (SELECT quantile_cont(c, 0.95) FROM pi), (SELECT n FROM cats)::BIGINT,
       (SELECT count(*) FILTER (WHERE c <= 2) FROM pu)::BIGINT
"""
