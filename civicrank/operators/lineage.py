"""Lineage: data fingerprint, model registry, promotion, publishing.

The registry and the manifests are append-only tables; "latest" is resolved
by ordering, never by overwriting.  The slate store is partitioned by batch
and written with dynamic partition overwrite, so re-publishing one batch
after a stop replaces exactly that batch's partition.
"""

from __future__ import annotations

import json
import os

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.functions.columns import hex16_to_unsigned, shortest_float_text


# ------------------------------------------------------------ fingerprint

def data_fingerprint(confidence: DataFrame) -> DataFrame:
    """Order-independent fingerprint of the confidence cells.

    Each cell hashes ``user_id,item_id,round(confidence * 10000)``; the first
    16 hex digits are read as an unsigned 64-bit number and summed exactly as
    a decimal, so row order and partitioning cannot change the result.
    """
    c = F.round(F.col("confidence") * F.lit(10000.0)).cast("long")
    text = F.concat_ws(",", F.col("user_id").cast("string"), F.col("item_id").cast("string"), c.cast("string"))
    h = hex16_to_unsigned(F.sha2(text, 256))
    agg = confidence.agg(
        F.sum(h.cast("decimal(38,0)")).alias("s"), F.count(F.lit(1)).alias("n"))
    s_text = F.coalesce(F.col("s"), F.lit(0).cast("decimal(38,0)")).cast("string")
    return agg.select(
        F.col("n").cast("long").alias("n_cells"),
        F.substring(F.sha2(F.concat(s_text, F.lit(":"), F.col("n").cast("string")), 256), 1, 16)
        .alias("fingerprint"),
    )


# DuckDB statements giving the same rows as the operators of this module,
# used to test them.  ``{confidence}`` produces confidence_matrix.
FINGERPRINT_SQL = """
WITH h AS (
  SELECT ('0x' || substr(sha256(user_id::VARCHAR || ',' || item_id::VARCHAR || ','
          || round(confidence * 10000)::BIGINT::VARCHAR), 1, 16))::UBIGINT AS h
  FROM ({confidence}))
SELECT count(*)::BIGINT, substr(sha256(coalesce(sum(h::HUGEINT), 0)::VARCHAR || ':' || count(*)::VARCHAR), 1, 16)
FROM h
"""

MODEL_HISTORY_SQL = """
WITH l AS (SELECT version FROM model_runs ORDER BY created_at DESC, version DESC LIMIT 1)
SELECT version, count(*)::BIGINT, min(created_at), max(created_at), version = (SELECT version FROM l)
FROM model_runs GROUP BY version
"""

SLATE_LINEAGE_SQL = """
WITH r AS (SELECT version, count(*) AS n FROM model_runs GROUP BY version)
SELECT batch_id, model_version, count(*)::BIGINT, coalesce(max(r.n), 0)::BIGINT, coalesce(max(r.n), 0) > 0
FROM published_slates p LEFT JOIN r ON p.model_version = r.version GROUP BY batch_id, model_version
"""


# ---------------------------------------------------------------- registry

def model_history(runs: DataFrame) -> DataFrame:
    """Each version's registrations and whether it is the latest registered."""
    order = F.struct("created_at", "version")
    latest = runs.agg(F.max_by("version", order).alias("_latest"))
    per = runs.groupBy("version").agg(
        F.count(F.lit(1)).alias("n_registrations"),
        F.min("created_at").alias("first_created_at"),
        F.max("created_at").alias("last_created_at"),
    )
    j = per.withColumn("_one", F.lit(1)).join(F.broadcast(latest.withColumn("_one", F.lit(1))), "_one")
    return j.select("version", F.col("n_registrations").cast("long"), "first_created_at",
                    "last_created_at", (F.col("version") == F.col("_latest")).alias("latest"))


def promotion_gate(runs: DataFrame, params: Params = Params()) -> DataFrame:
    """Whether each registered run's ``<metric>_at_k`` clears the floor; never raises."""
    metric = params.promotion_metric
    floor = float(params.promotion_floor)
    field = f"{metric}_at_k"
    value = F.col("metrics").getField(field).cast("double")
    promote = F.coalesce(value >= F.lit(floor), F.lit(False))
    v_text = F.coalesce(shortest_float_text(value), F.lit("None"))
    floor_text = repr(floor)
    reason = F.when(promote, F.concat(F.lit(f"{field}="), v_text, F.lit(f" >= floor {floor_text}"))) \
        .otherwise(F.concat(F.lit(f"{field}="), v_text, F.lit(f" below floor {floor_text}")))
    return runs.select("version", "created_at", F.lit(metric).alias("metric"), value.alias("value"),
                       F.lit(floor).alias("floor"), promote.alias("promote"), reason.alias("reason"))


def last_registration(runs: DataFrame) -> DataFrame:
    """The last registered row of each version (created_at, then row content)."""
    return runs.groupBy("version").agg(
        F.max_by(F.struct(*runs.columns), F.col("created_at")).alias("r")).select("r.*")


def slate_lineage_check(slates: DataFrame, runs: DataFrame) -> DataFrame:
    """Whether every batch names a registered model version."""
    regs = runs.groupBy("version").agg(F.count(F.lit(1)).alias("n_registrations"))
    per = slates.groupBy("batch_id", "model_version").agg(F.count(F.lit(1)).alias("n_rows"))
    j = per.join(regs, per.model_version == regs.version, "left")
    n = F.coalesce("n_registrations", F.lit(0)).cast("long")
    return j.select("batch_id", "model_version", F.col("n_rows").cast("long"),
                    n.alias("n_registrations"), (n > 0).alias("registered"))


# ------------------------------------------------------------- publishing

SLATE_COLUMNS = ["batch_id", "user_id", "item_id", "rank", "score", "category",
                 "model_version", "generated_at"]


def publish_slates(slates: DataFrame, store: str, csv_dir: str | None = None) -> None:
    """Write slates into the store partitioned by ``batch_id``.

    Dynamic partition overwrite replaces only the batches present in
    ``slates``; a re-run of one batch therefore neither loses nor doubles
    rows.  The optional CSV copy is ordered by user and rank.
    """
    (slates.write.mode("overwrite").option("partitionOverwriteMode", "dynamic")
     .partitionBy("batch_id").parquet(store))
    if csv_dir is not None:
        slates.orderBy("batch_id", "user_id", "rank").write.mode("overwrite") \
            .option("partitionOverwriteMode", "dynamic").option("header", True).partitionBy("batch_id").csv(csv_dir)


def read_slate_store(spark: SparkSession, store: str, columns: list[str] = SLATE_COLUMNS) -> DataFrame:
    df = spark.read.option("basePath", store).parquet(store)
    # Ids like 2026-07-01 would be read back as dates, so the partition's type is given.
    kinds = ", ".join(f"`{f.name}` {'string' if f.name == 'batch_id' else f.dataType.simpleString()}" for f in df.schema)
    df = spark.read.schema(kinds).option("basePath", store).parquet(store)
    return df.select(*[c for c in columns if c in df.columns])


def manifest_rows(slates: DataFrame, runs: DataFrame, params: Params = Params()) -> DataFrame:
    """One manifest row per batch: size, lineage, metric and promotion decision."""
    dedup = slates.dropDuplicates()
    per = dedup.groupBy("batch_id").agg(
        F.max("model_version").alias("model_version"),
        F.count_distinct("user_id").alias("n_users_scored"),
        F.count(F.lit(1)).alias("n_recommendation_rows"),
    )
    last = promotion_gate(last_registration(runs), params).select(
        F.col("version").alias("_v"), F.col("value").alias("ndcg_at_k"), F.col("promote").alias("_promote"))
    j = per.join(last, per.model_version == last._v, "left")
    newest = per.agg(F.max("batch_id").alias("_newest"))
    j = j.withColumn("_one", F.lit(1)).join(F.broadcast(newest.withColumn("_one", F.lit(1))), "_one")
    return j.select(
        "batch_id", "model_version", F.col("n_users_scored").cast("long"),
        F.col("n_recommendation_rows").cast("long"), F.col("ndcg_at_k").cast("double"),
        F.coalesce("_promote", F.lit(False)).alias("promote"),
        (F.col("batch_id") == F.col("_newest")).alias("latest"),
    )


def write_manifest(manifest: DataFrame, manifest_dir: str) -> None:
    """Store one row per batch; a rerun of a batch replaces its row."""
    manifest.drop("latest").write.mode("overwrite").option("partitionOverwriteMode", "dynamic") \
        .partitionBy("batch_id").parquet(manifest_dir)


def read_manifests(spark: SparkSession, manifest_dir: str) -> DataFrame:
    """All manifest rows; ``latest`` marks the greatest batch of those stored now."""
    columns = [f.name for f in spark.read.parquet(manifest_dir).schema]
    m = read_slate_store(spark, manifest_dir, columns)
    newest = m.agg(F.max("batch_id").alias("_newest"))
    j = m.withColumn("_one", F.lit(1)).join(F.broadcast(newest.withColumn("_one", F.lit(1))), "_one")
    return j.select("batch_id", *(c for c in m.columns if c != "batch_id"), (F.col("batch_id") == F.col("_newest")).alias("latest"))


def latest_manifest(spark: SparkSession, manifest_dir: str) -> DataFrame:
    return read_manifests(spark, manifest_dir).where("latest").drop("latest")


# ------------------------------------------------------------ model store

def register_versions(history: DataFrame, store: str) -> None:
    """Add registry rows (``version, revision, created_at``) to the history."""
    _write_registrations(history.select(
        "version", "revision", F.lit(None).cast("string").alias("metadata"), F.col("created_at").cast("timestamp"),
        F.concat_ws("-", "version", F.unix_micros(F.col("created_at").cast("timestamp"))).alias("registration")), store)


def _write_registrations(rows: DataFrame, store: str) -> None:
    """Store each registration in a folder of its own, so that repeating one leaves a single row."""
    rows.write.mode("overwrite").option("partitionOverwriteMode", "dynamic").partitionBy("registration") \
        .parquet(os.path.join(store, "history"))


def save_model_tables(store: str, version: str, model_items: DataFrame, model_users: DataFrame | None = None) -> None:
    """Store a model's tables under ``version``; other versions stay as they are."""
    for name, table in (("model_items", model_items), ("model_users", model_users)):
        if table is not None:
            table.withColumn("version", F.lit(version)).write.mode("overwrite") \
                .option("partitionOverwriteMode", "dynamic").partitionBy("version").parquet(os.path.join(store, name))


def register_model(spark: SparkSession, store: str, version: str, metadata: dict, created_at=None,
                   registration: str | None = None) -> None:
    """Add a version with its metadata to the registry history; the time defaults to now.

    ``registration`` names the run that registers, by default the version
    itself.  When a stopped run registers again, its row is replaced; another
    run adds a row.
    """
    row = spark.createDataFrame(
        [(version, metadata.get("revision"), json.dumps(metadata | {"version": version}, default=str, sort_keys=True))],
        "version string, revision string, metadata string",
    ).withColumn("created_at", F.current_timestamp() if created_at is None else F.lit(created_at).cast("timestamp"))
    _write_registrations(row.withColumn("registration", F.lit(registration or version)), store)


def save_model(spark: SparkSession, store: str, version: str, model_items: DataFrame,
               model_users: DataFrame | None, metadata: dict, created_at=None) -> None:
    """Store a model's tables, then register the version."""
    save_model_tables(store, version, model_items, model_users)
    register_model(spark, store, version, metadata, created_at)


def registered_runs(spark: SparkSession, store: str) -> DataFrame:
    """The registry's rows with the fingerprint and metrics kept in their metadata."""
    kept = F.from_json("metadata", "data_fingerprint string, metrics struct<precision_at_k double, recall_at_k double, "
                                   "map_at_k double, ndcg_at_k double, coverage double, diversity double>")
    return model_versions(spark, store).select("version", "revision", "created_at", kept.alias("kept")).select(
        "version", "revision", "created_at", "kept.*")


def model_versions(spark: SparkSession, store: str) -> DataFrame:
    """All registrations: ``version, revision, metadata, created_at``."""
    return spark.read.parquet(os.path.join(store, "history")).drop("registration")


def resolve_version(spark: SparkSession, store: str, version: str | None = None) -> str:
    """The named version if registered, else the last registered one; error if none."""
    hist = model_versions(spark, store)
    if version is not None:
        if hist.where(F.col("version") == version).isEmpty():
            raise KeyError(f"model version {version!r} is not registered")
        return version
    row = hist.agg(F.max_by("version", F.struct("created_at", "version")).alias("v")).first()
    if row is None or row.v is None:
        raise KeyError("the model registry is empty")
    return row.v


def load_model_items(spark: SparkSession, store: str, version: str | None = None) -> DataFrame:
    v = resolve_version(spark, store, version)
    df = spark.read.parquet(os.path.join(store, "model_items"))
    return df.where(F.col("version") == v).drop("version")


def load_model_scale(spark: SparkSession, store: str, version: str | None = None) -> DataFrame:
    """One row ``(reference_ts, max_rating)``: the time and rating scale that the model's confidence values used."""
    v = resolve_version(spark, store, version)
    last = last_registration(model_versions(spark, store).where(F.col("version") == v))
    return last.select(F.from_json("metadata", "reference_ts double, max_rating double").alias("m")).select("m.*")


def load_model_users(spark: SparkSession, store: str, version: str | None = None) -> DataFrame:
    v = resolve_version(spark, store, version)
    df = spark.read.parquet(os.path.join(store, "model_users"))
    return df.where(F.col("version") == v).drop("version")
