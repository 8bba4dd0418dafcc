"""The batch recommender end to end: fit, score, evaluate, check, publish.

``train_hybrid_model`` fits popularity, the truncated SVD and category
preferences and registers the model.  ``recommend`` scores every train user:
warm users by their factors against all programs (vectorised blocks, seen
programs masked, best N kept), cold users by the cold-start blend of their
preferred category.  ``run`` chains every stage and stores each stage's
output as a table below the run folder; ``start_stage`` resumes a run from a
stage by reading the earlier stages' tables, which also cuts the lineage of
the later stages.
"""

from __future__ import annotations

import os
import time
from collections.abc import Callable
from dataclasses import dataclass, field
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators import (
    evaluation,
    factors,
    features,
    hybrid,
    hybrid_slates,
    lineage,
    prepare,
    quality,
    ranking,
    slates,
)
from civicrank.plans.context import Inputs
from civicrank.sources.sinks import path_exists, read_json_report, read_stage, write_json_report, write_table

STAGES = ["validate", "prepare", "features", "fit", "score", "evaluate", "check", "publish"]


@dataclass
class Model:
    version: str
    k: int
    users: DataFrame        # user_id, factors, history_count, preferred_category
    items: DataFrame        # item_id, factors, pop_score, category
    explained: float | None = None
    fingerprint: str | None = None
    metadata: dict = field(default_factory=dict)


def fit_model(x: Inputs, params: Params = Params()) -> Model:
    """Fit popularity, the truncated SVD and preferences on the train rows."""
    fit = factors.fit_factors(x.confidence, params.n_factors, params.seed)
    model_users = factors.user_factors(x.confidence, fit).join(x.user_state.select("user_id", "history_count", "preferred_category"),
                               "user_id", "left")
    model_items = fit.items.join(x.popularity.select("item_id", "pop_score"), "item_id", "left") \
        .join(x.items.select("item_id", "category"), "item_id", "left")
    return Model(version="", k=fit.k, users=model_users, items=model_items)


def register_model(x: Inputs, model: Model, store: str, metrics: dict, params: Params = Params(),
                   revision: str = "unknown", created_at=None) -> None:
    """Register a stored model with its revision, parameters, sizes, data fingerprint and metrics."""
    state = x.state.first()
    model.fingerprint = lineage.data_fingerprint(x.confidence).first().fingerprint
    model.metadata = {
        "revision": revision, "n_users": int(state.n_users), "n_items": int(state.n_items), "n_factors": model.k,
        "data_fingerprint": model.fingerprint, "metrics": metrics,
        "reference_ts": state.reference_ts, "max_rating": state.max_rating,
        "params": {"alpha": params.alpha, "half_life_days": params.half_life_days,
                   "cold_start_min": params.cold_start_min, "seed": params.seed},
    }
    lineage.register_model(x.spark, store, model.version, model.metadata, created_at)


def store_model(x: Inputs, store: str, version: str, params: Params = Params(),
                fit: Callable[[Inputs, Params], Model] = fit_model) -> Model:
    """Fit the model and store its tables under ``version``; the result reads the stored tables."""
    model = fit(x, params)
    lineage.save_model_tables(store, version, model.items, model.users)
    return stored_model(x.spark, store, version)


def stored_model(spark: SparkSession, store: str, version: str) -> Model:
    """The stored tables of ``version``; an error if one of them was never written."""
    tables = []
    for name in ("model_users", "model_items"):
        path = os.path.join(store, name)
        if not path_exists(spark, os.path.join(path, f"version={version}")):
            raise FileNotFoundError(f"no {name} of version {version} in {store}")
        tables.append(spark.read.parquet(path).where(F.col("version") == version).drop("version"))
    first = tables[1].select(F.size("factors").alias("k")).first()
    return Model(version, first.k if first else 0, *tables)


def train_hybrid_model(x: Inputs, store: str, version: str, params: Params = Params(),
                       revision: str = "unknown", created_at=None) -> Model:
    """Fit and evaluate the model, then register it under ``version`` with its metrics."""
    model = store_model(x, store, version, params)
    summary = evaluate_model(x, model, params)[0].first()
    register_model(x, model, store, summary.asDict() if summary else {}, params, revision, created_at)
    return model


def recommend(x: Inputs, model: Model, n: int, users: DataFrame | None = None,
              params: Params = Params()) -> DataFrame:
    """Top-``n`` unseen programs for every train user (or the given users).

    Returns ``user_id, item_id, rank, score, route`` (score rounded to 6 decimals).
    """
    state = model.users
    if users is not None:
        state = state.join(users.select("user_id"), "user_id", "left_semi")
    top = hybrid_slates.unseen_by_route(x.train, state, model.items, x.cold_scores, n, params)
    return top.select("user_id", "item_id", "rank", F.round("score", 6).alias("score"), "route")


def batch_recommendations(x: Inputs, model: Model, batch_id: str, model_path: str,
                          params: Params = Params(), generated_at: str | None = None) -> DataFrame:
    """Slates for every train user with category and lineage columns."""
    top = recommend(x, model, params.top_n, params=params)
    out = ranking.with_category(top, x.items)
    generated_at = generated_at or datetime.now(timezone.utc).strftime("%Y-%m-%dT%H:%M:%S")
    return out.select("user_id", "item_id", "rank", "score", "category",
                      F.lit(model_path).alias("model_path"), F.lit(batch_id).alias("batch_id"),
                      F.lit(generated_at).alias("generated_at"), "route")


def evaluate_model(x: Inputs, model: Model, params: Params = Params()):
    """Score evaluable users (seen programs masked) and measure the slates.

    Returns ``(summary, sweep, cold_slice)``.
    """
    users = x.truth.select("user_id").distinct()
    return evaluate_ranked(x, recommend(x, model, max(params.eval_ks), users=users, params=params).persist(), model.version, params)


def evaluate_ranked(x: Inputs, ranked: DataFrame, version: str, params: Params = Params()):
    """The same measures for slates that are ranked already."""
    slates_df = ranked.select("user_id", "item_id", "rank", F.lit(version).alias("batch_id"))
    summary, sweep = evaluation.evaluate_slates(slates_df, x.truth, x.train, x.content, params, [version])
    return summary, sweep, evaluation.cold_start_slice(slates_df, x.history, x.truth, params.k, [version])


def report_model(x: Inputs, model: Model, folder: str, params: Params = Params()) -> DataFrame:
    """Evaluation report of a model: all evaluable users at every cut-off, and the cold ones; stored below ``folder``."""
    ranked = recommend(x, model, max(params.eval_ks), users=x.truth.select("user_id").distinct(), params=params)
    write_table(ranked.withColumn("batch_id", F.lit("model")), os.path.join(folder, "ranked"))
    report = evaluation.evaluation_report(x.spark.read.parquet(os.path.join(folder, "ranked")), x.truth, x.train, x.content,
                                          x.history, "model", params)
    return x.spark.read.parquet(write_table(report, os.path.join(folder, "report")))


def rescore(x: Inputs, store: str, folder: str, version: str | None = None, params: Params = Params()) -> DataFrame:
    """Slates for every resident with history in ``x``, from the stored model as it is; nothing is trained.

    Histories, preferred categories and user factors come from the rows of
    ``x``; programs, popularity, reference time and rating scale from the
    model.  Programs that the model doesn't know are left out.
    """
    spark = x.spark

    def stored(df: DataFrame, name: str) -> DataFrame:
        return spark.read.parquet(write_table(df, os.path.join(folder, name)))

    programs = lineage.load_model_items(spark, store, version)
    scale = lineage.load_model_scale(spark, store, version)
    first = programs.select(F.size("factors").alias("k")).first()
    histories = stored(x.standard.join(programs, "item_id", "left_semi"), "histories")
    confidence = stored(features.confidence_matrix(histories, scale, params), "confidence")
    state = hybrid.hybrid_user_state(confidence, features.user_features(histories, x.items, scale, params), params)
    users = stored(hybrid.user_factors(confidence, programs, first.k if first else 0).join(
        state.drop("cold"), "user_id"), "users")
    cold = stored(hybrid.cold_start_scores(hybrid.content_affinity(programs, users), programs), "cold_scores")
    top = hybrid_slates.unseen_by_route(histories, users, programs, cold, params.top_n, params)
    return hybrid_slates.finished(top, x.items)


# ------------------------------------------------------------------- run

@dataclass
class RunResult:
    batch_id: str
    summary: dict


def _stage_dir(run_dir: str, name: str) -> str:
    return os.path.join(run_dir, name)


def run(spark: SparkSession, root: str, run_dir: str, batch_id: str, params: Params = Params(),
        start_stage: str = "validate", revision: str = "unknown", raise_on_block: bool = True,
        generated_at: str | None = None, stop_before: str | None = None, version: str | None = None,
        created_at=None, fit: Callable[[Inputs, Params], Model] = fit_model,
        laps: dict[str, float] | None = None) -> RunResult:
    """Run the whole batch, or resume it from ``start_stage``; ``stop_before`` names a stage to stop at.

    Each stage writes its tables below ``run_dir``; a resumed run reads the
    earlier stages' tables instead of recomputing them, needs no raw tables
    after ``features``, and fails if one of them is missing or incomplete.
    The input gate and the post-scoring gate write their reports before
    refusing; a batch refused by either is not published.  The model is
    registered as ``version`` (default: the batch id) at ``created_at``
    (default: now); ``fit`` makes it.  ``laps`` receives the seconds of each
    step, 0 for one that is not over.
    """
    version = version or batch_id
    t0 = time.time()
    laps = {} if laps is None else laps
    last = {"name": None, "t": t0}

    def lap(name: str | None) -> None:
        now = time.time()
        if last["name"] is not None:
            laps[last["name"]] = round(now - last["t"], 3)
        last["name"], last["t"] = name, now
        if name is not None:
            laps[name] = 0.0

    lap("load")
    if start_stage not in STAGES:
        raise ValueError(f"unknown stage {start_stage!r}; stages are {STAGES}")
    first = STAGES.index(start_stage)
    end = len(STAGES) if stop_before is None else STAGES.index(stop_before)
    feat_dir = _stage_dir(run_dir, "features")
    # Stages kept by the inputs (items, features, popularity, truth) are written
    # once, into this run's features folder, where a resumed run finds them.
    x = Inputs(spark, root, params, stage_dir=feat_dir, resume=first > STAGES.index("features"))
    if first <= STAGES.index("features"):
        x.ratings, x.catalogue  # opened here, so that a missing table fails at once
    reports = _stage_dir(run_dir, "reports")
    summary: dict = {"batch_id": batch_id}

    standard_path = _stage_dir(run_dir, "standard")
    split_path = _stage_dir(run_dir, "split")
    lap("validate")
    if first <= STAGES.index("validate"):
        gate = quality.run_input_quality(spark, x.ratings, x.catalogue, params, report_dir=reports,
                                         quarantine_dir=_stage_dir(run_dir, "quarantine"),
                                         raise_on_block=raise_on_block)
        summary["input_quality"] = {k: gate.summary[k] for k in ("rows_in", "rows_out", "passed")}
        gate.clean.write.mode("overwrite").parquet(_stage_dir(run_dir, "clean"))
    lap("prepare")
    if end <= STAGES.index("prepare"):
        return RunResult(batch_id, summary)
    if first <= STAGES.index("prepare"):
        clean = read_stage(spark, _stage_dir(run_dir, "clean"))
        prepare.standardize(clean).write.mode("overwrite").parquet(standard_path)
        prepare.temporal_split(spark.read.parquet(standard_path), params) \
            .write.mode("overwrite").partitionBy("split").parquet(split_path)
    if end <= STAGES.index("features"):
        return RunResult(batch_id, summary)
    # Later stages read the stored split: lineage starts from the written table.
    x.__dict__["split"] = read_stage(spark, split_path).select(
        "user_id", "item_id", "rating", "timestamp", "event_date", "interaction_count", "split")
    lap("features")
    if first <= STAGES.index("features"):
        x.keep_all()
        for name, df in {"item_features": features.item_features(x.train, x.items),
                         "id_maps": prepare.id_maps(x.train)}.items():
            df.write.mode("overwrite").parquet(os.path.join(feat_dir, name))
    if end <= STAGES.index("fit"):
        return RunResult(batch_id, summary)

    store = _stage_dir(run_dir, "models")
    lap("fit")
    if first <= STAGES.index("fit"):
        model = store_model(x, store, version, params, fit)
    else:
        model = stored_model(spark, store, version)
    summary["model_version"] = model.version
    if end <= STAGES.index("score"):
        return RunResult(batch_id, summary)

    # Lists are scored once, long enough for every cut-off of the evaluation.
    scored_path = _stage_dir(run_dir, "slates_pending")
    lap("score")
    if first <= STAGES.index("score"):
        longest = params.with_(top_n=max(params.top_n, *params.eval_ks))
        batch_recommendations(x, model, batch_id, store, longest, generated_at).write.mode("overwrite").parquet(scored_path)
    if end <= STAGES.index("evaluate"):
        return RunResult(batch_id, summary)
    scored = read_stage(spark, scored_path)
    recs = scored.where(F.col("rank") <= params.top_n)

    lap("evaluate")
    if first <= STAGES.index("evaluate"):
        ev, sweep, cold = evaluate_ranked(x, scored, model.version, params)
        ev.write.mode("overwrite").parquet(os.path.join(reports, "evaluation"))
        sweep.write.mode("overwrite").json(os.path.join(reports, "evaluation_k_sweep"))
        cold.write.mode("overwrite").json(os.path.join(reports, "evaluation_cold_start"))
        measured = spark.read.parquet(os.path.join(reports, "evaluation")).first()
        register_model(x, model, store, measured.asDict() if measured else {}, params, revision, created_at)
    ev_row = read_stage(spark, os.path.join(reports, "evaluation")).first()
    summary["metrics"] = ev_row.asDict() if ev_row else {}
    registered = lineage.last_registration(lineage.registered_runs(spark, store).where(F.col("version") == version))
    decision = lineage.promotion_gate(registered, params).select("version", "promote")
    summary["promote"] = decision.first().promote
    if end <= STAGES.index("check"):
        return RunResult(batch_id, summary)

    lap("check")
    check = slates.post_scoring_gate(
        recs.select("batch_id", "user_id", "item_id", "rank"), x.items,
        x.train.agg(F.lit(batch_id).alias("batch_id"), F.count_distinct("user_id").alias("eligible")), params)
    checks = [r.asDict() for r in check.collect()]
    write_json_report(spark, reports, "data_quality_post_scoring.json", {"checks": checks})
    failed = [c["name"] for c in checks if c["severity"] == "BLOCK" and not c["passed"]]
    summary["post_scoring_failed"] = failed
    if failed and raise_on_block:
        raise slates.PostScoringError("failed blocking checks: " + ", ".join(failed))

    lap("publish")
    if end <= STAGES.index("publish"):
        return RunResult(batch_id, summary)
    published = False
    input_report = read_json_report(spark, os.path.join(reports, "data_quality_input.json"))
    if not failed and input_report["passed"]:
        pub = recs.select("batch_id", "user_id", "item_id", "rank", "score", "category",
                          F.lit(model.version).alias("model_version"),
                          F.col("generated_at").cast("timestamp").alias("generated_at"), "route")
        lineage.publish_slates(pub, _stage_dir(run_dir, "publish/slates"),
                               _stage_dir(run_dir, "publish/slates_csv"))
        sizes = pub.groupBy("batch_id", F.col("model_version").alias("version")).agg(
            F.count_distinct("user_id").alias("n_users_scored"), F.count(F.lit(1)).alias("n_recommendation_rows"))
        manifest = sizes.join(registered, "version").join(decision, "version").select(
            "batch_id", F.col("version").alias("model_version"), "revision", "data_fingerprint", "n_users_scored",
            "n_recommendation_rows", "metrics.*", F.lit(input_report["passed"]).alias("input_quality_passed"),
            F.lit(not failed).alias("post_scoring_quality_passed"), "promote",
            F.lit(_stage_dir(run_dir, "publish/slates")).alias("slates_path"),
            F.lit(_stage_dir(run_dir, "publish/slates_csv")).alias("csv_path"), F.lit(reports).alias("reports_path"))
        lineage.write_manifest(manifest, _stage_dir(run_dir, "publish/manifests"))
        published = True
    summary["published"] = published
    lap(None)
    summary["stage_seconds"] = laps
    summary["elapsed_sec"] = round(time.time() - t0, 3)
    return RunResult(batch_id, summary)


def summary_frame(spark: SparkSession, result: RunResult) -> DataFrame:
    """The run summary as one row."""
    s = result.summary
    m = s.get("metrics", {})
    iq = s.get("input_quality", {})
    row = (result.batch_id, s.get("model_version"), iq.get("rows_in"), iq.get("rows_out"),
           m.get("n_eval_users"), m.get("precision_at_k"), m.get("recall_at_k"), m.get("map_at_k"),
           m.get("ndcg_at_k"), m.get("coverage"), m.get("diversity"), bool(s.get("promote")),
           bool(s.get("published")), ",".join(s.get("post_scoring_failed", [])))
    return spark.createDataFrame([row], (
        "batch_id string, model_version string, rows_in long, rows_out long, n_eval_users long, "
        "precision_at_k double, recall_at_k double, map_at_k double, ndcg_at_k double, "
        "coverage double, diversity double, promote boolean, published boolean, failed_checks string"))

