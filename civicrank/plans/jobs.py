"""Jobs: one function per report, each taking (spark, root).

``root`` is the folder holding the input tables (``ratings``, ``catalogue``,
``genres``, ``rec_requests``, ``published_slates``, ``model_runs``) as
Parquet.  Each job composes operators into one lazy plan and returns the
resulting DataFrame; jobs with side outputs write them below the scratch
folder named by ``spark.checkpoint.dir``.
"""

from __future__ import annotations

import os
from datetime import datetime, timezone

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators import catalogue as cat
from civicrank.operators import engagement, evaluation, features, lineage, monitoring, prepare, quality, ranking, slate_history
from civicrank.operators import factors, position_bias, serving, similarity
from civicrank.operators import requests as req
from civicrank.operators import sketches
from civicrank.operators import slates as slates_ops
from civicrank.plans import pipeline, replay, timings, tuning
from civicrank.plans.context import Inputs
from civicrank.sources.sinks import new_run_folder, write_table

#: The stored tables end with June 2026; a fixed clock lets reruns agree.
P = Params(as_of=datetime(2026, 7, 1, tzinfo=timezone.utc))


# ------------------------------------------------------------- catalogue

def catalogue_items(spark: SparkSession, root: str) -> DataFrame:
    """One row per program with its name and primary category."""
    return Inputs(spark, root, P).items


def catalogue_conflicts(spark: SparkSession, root: str) -> DataFrame:
    """Program ids the feed sent more than once, and how their rows differ."""
    return cat.catalogue_conflicts(Inputs(spark, root, P).catalogue)


# --------------------------------------------------------------- quality

def check_schema(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_schema(spark, Inputs(spark, root, P).ratings)


def check_min_rows(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_min_rows(Inputs(spark, root, P).ratings, P.min_rows)


def check_missing_ids(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_missing_ids(Inputs(spark, root, P).ratings, P.max_null_id_fraction)


def check_ratings(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_ratings(Inputs(spark, root, P).ratings, P)


def check_timestamps(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_timestamps(Inputs(spark, root, P).ratings, P)


def check_orphans(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return quality.check_orphans(x.ratings, x.catalogue, P.max_orphan_fraction)


def check_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return quality.check_duplicates(Inputs(spark, root, P).ratings)


def input_quality_gate(spark: SparkSession, root: str) -> DataFrame:
    """Seven named checks; writes the report and quarantine, then gates the run."""
    x = Inputs(spark, root, P)
    out = new_run_folder(spark, "input_quality")
    result = quality.run_input_quality(
        spark, x.ratings, x.catalogue, P,
        report_dir=os.path.join(out, "reports"), quarantine_dir=os.path.join(out, "quarantine"))
    return result.report


def clean_interactions(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, P).clean


def rejected_interactions(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return quality.rejected_interactions(x.ratings, x.catalogue, P)


def profile_interactions(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return quality.profile_interactions(x.ratings, x.items)


# ----------------------------------------------------------- preparation

def standardize(spark: SparkSession, root: str) -> DataFrame:
    """Write the standard interactions and the items table; returns the interactions read back."""
    out = new_run_folder(spark, "standard")
    x = Inputs(spark, root, P, stage_dir=out)
    x.items  # written to the folder on first use
    return spark.read.parquet(write_table(x.standard, os.path.join(out, "interactions")))


def temporal_split(spark: SparkSession, root: str) -> DataFrame:
    """Write the train and test tables below one folder; returns both read back."""
    split = prepare.temporal_split(Inputs(spark, root, P).standard, P)
    path = write_table(split, os.path.join(new_run_folder(spark, "split"), "split"), partition_by=["split"])
    return spark.read.parquet(path).select(split.columns)


def id_maps(spark: SparkSession, root: str) -> DataFrame:
    return prepare.id_maps(Inputs(spark, root, P).train)


def ground_truth(spark: SparkSession, root: str) -> DataFrame:
    return prepare.require_rows(Inputs(spark, root, P).truth, "ground truth")


# -------------------------------------------------------------- features

def build_features(spark: SparkSession, root: str) -> DataFrame:
    """Fit the feature state on train rows and write every feature table."""
    x = Inputs(spark, root, P)
    out = new_run_folder(spark, "features")
    tables = {
        "confidence_matrix": x.confidence, "item_content": x.content,
        "user_features": x.users, "item_features": features.item_features(x.train, x.items),
        "id_maps": prepare.id_maps(x.train),
    }
    for name, df in tables.items():
        df.write.mode("overwrite").parquet(os.path.join(out, name))
    x.state.write.mode("overwrite").parquet(os.path.join(out, "feature_state"))
    return spark.read.parquet(os.path.join(out, "feature_state")).select(
        "n_users", "n_items", "reference_ts", "categories")


def recency_weight(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return features.recency_weights(x.train, x.state, P)


def confidence_matrix(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, P).confidence


def item_content(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, P).content


def user_features(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, P).users


def item_features(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return features.item_features(x.train, x.items)


def user_preference(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return features.user_preference(x.users, x.state)


def popularity_scores(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, P).popularity


def popular_top_k(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return ranking.popular_top_k(x.popularity, x.items, 10)


def popularity_slates(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return ranking.popularity_slates(x.train, x.popularity, x.items, P.top_n)


def user_history_segments(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.user_history_segments(Inputs(spark, root, P).history)


# ------------------------------------------------------------ evaluation

def _evaluable(spark: SparkSession, root: str):
    x = Inputs(spark, root, P)
    batches = evaluation.batch_ids(x.slates)
    return x, batches


def per_user_ranking_metrics(spark: SparkSession, root: str) -> DataFrame:
    x, b = _evaluable(spark, root)
    return evaluation.per_user_metrics(x.slates, x.truth, list(P.k_sweep), b)


def metrics_k_sweep(spark: SparkSession, root: str) -> DataFrame:
    x, b = _evaluable(spark, root)
    return evaluation.metrics_k_sweep(x.slates, x.truth, list(P.k_sweep), b)


def catalogue_coverage(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return evaluation.catalogue_coverage(x.slates, x.train, P.k)


def intra_list_diversity(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return evaluation.diversity_of_all_slates(x.slates, x.content, P.k)


def slate_taste_diversity(spark: SparkSession, root: str) -> DataFrame:
    """How varied each published top-10 list is by who uses its programs: programs of one audience count as alike."""
    x = Inputs(spark, root, P)
    return evaluation.vector_diversity(x.slates, factors.fit_factors(x.confidence, P.n_factors, P.seed).items, P.k)


def cold_start_slice(spark: SparkSession, root: str) -> DataFrame:
    x, b = _evaluable(spark, root)
    return evaluation.cold_start_slice(x.slates, x.history, x.truth, P.k, b)


def evaluate_slates(spark: SparkSession, root: str) -> DataFrame:
    """Headline metrics per batch; writes the report with the sweep and cold slice."""
    x, b = _evaluable(spark, root)
    summary, sweep = evaluation.evaluate_slates(x.slates, x.truth, x.train, x.content, P, b)
    out = new_run_folder(spark, "evaluation")
    summary.write.mode("overwrite").parquet(os.path.join(out, "summary"))
    sweep.write.mode("overwrite").json(os.path.join(out, "k_sweep"))
    evaluation.cold_start_slice(x.slates, x.history, x.truth, P.k, b) \
        .write.mode("overwrite").json(os.path.join(out, "cold_start"))
    spark.read.parquet(os.path.join(out, "summary")).write.mode("overwrite").json(os.path.join(out, "report"))
    return spark.read.parquet(os.path.join(out, "summary"))


def metrics_by_category(spark: SparkSession, root: str) -> DataFrame:
    x, b = _evaluable(spark, root)
    return evaluation.metrics_by_category(x.slates, x.truth, x.users, P.k, b)


def seen_items_in_slates(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return evaluation.seen_items_in_slates(x.published, x.train)


# ---------------------------------------------------------- slate checks

def check_slate_duplicates(spark: SparkSession, root: str) -> DataFrame:
    return slates_ops.check_slate_duplicates(Inputs(spark, root, P).published)


def check_slate_length(spark: SparkSession, root: str) -> DataFrame:
    return slates_ops.check_slate_length(Inputs(spark, root, P).published, P.top_n)


def check_slate_orphans(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return slates_ops.check_slate_orphans(x.published, x.catalogue)


def post_scoring_gate(spark: SparkSession, root: str) -> DataFrame:
    """Five checks per batch; the report is written, then only batches that pass go to the store beside it."""
    x = Inputs(spark, root, P)
    receipts = quality.first_valid_receipts(x.ratings, x.catalogue, P)
    report = slates_ops.post_scoring_gate(
        x.published.select("batch_id", "user_id", "item_id", "rank"), x.catalogue,
        slates_ops.eligible_at_release(x.published, receipts), P)
    out = new_run_folder(spark, "post_scoring")
    report.write.mode("overwrite").json(os.path.join(out, "report"))
    report = spark.read.schema(report.schema).json(os.path.join(out, "report"))
    lineage.publish_slates(slates_ops.accepted_slates(x.slates.select(*lineage.SLATE_COLUMNS), report), os.path.join(out, "slates"))
    return report


# --------------------------------------------------------------- lineage

def data_fingerprint(spark: SparkSession, root: str) -> DataFrame:
    return lineage.data_fingerprint(Inputs(spark, root, P).confidence)


def model_history(spark: SparkSession, root: str) -> DataFrame:
    runs = Inputs(spark, root, P).runs
    if runs.isEmpty():
        raise ValueError("the model registry is empty")
    return lineage.model_history(runs)


def promotion_gate(spark: SparkSession, root: str) -> DataFrame:
    return lineage.promotion_gate(Inputs(spark, root, P).runs, P)


def slate_lineage_check(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return lineage.slate_lineage_check(x.published, x.runs)


def publish_batch(spark: SparkSession, root: str) -> DataFrame:
    """Publish every batch with its manifest; returns the manifest rows."""
    x = Inputs(spark, root, P)
    out = new_run_folder(spark, "publish")
    slates = x.slates.select(*lineage.SLATE_COLUMNS)
    lineage.publish_slates(slates, os.path.join(out, "slates"), os.path.join(out, "slates_csv"))
    manifest = lineage.manifest_rows(slates, x.runs, P)
    lineage.write_manifest(manifest, os.path.join(out, "manifests"))
    return lineage.read_manifests(spark, os.path.join(out, "manifests"))


def republish_after_stop(spark: SparkSession, root: str) -> DataFrame:
    """Publish all batches, then the newest again as after a stop; read the store back."""
    x = Inputs(spark, root, P)
    store = os.path.join(new_run_folder(spark, "republish"), "slates")
    published = x.published.select(*lineage.SLATE_COLUMNS)
    lineage.publish_slates(published, store)
    newest = evaluation.batch_ids(published)[-1]
    lineage.publish_slates(published.where(published.batch_id == newest), store)
    return lineage.read_slate_store(spark, store)


# ------------------------------------------------------------ monitoring

def late_arrival_report(spark: SparkSession, root: str) -> DataFrame:
    return monitoring.late_arrival_report(Inputs(spark, root, P).ratings, P)


def quality_trend_by_month(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return monitoring.quality_trend_by_month(x.ratings, x.catalogue, P)


def category_engagement_summary(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return monitoring.category_engagement_summary(x.clean, x.items)


def engagement_drift_by_month(spark: SparkSession, root: str) -> DataFrame:
    """How far each month's engagement departs from all earlier months: when to train again."""
    x = Inputs(spark, root, P)
    return engagement.engagement_drift_by_month(x.clean, x.items)


def slate_experiment_kpis(spark: SparkSession, root: str) -> DataFrame:
    """Click-through and registration of the arms of the running slate experiment."""
    return engagement.slate_experiment_kpis(Inputs(spark, root, P).slate_events)


def feedback_loop_share(spark: SparkSession, root: str) -> DataFrame:
    """Share of registrations that followed a recommendation, per category."""
    x = Inputs(spark, root, P)
    return engagement.feedback_loop_share(x.slate_events, x.items)


def slate_acceptance_report(spark: SparkSession, root: str) -> DataFrame:
    """Whether each batch is fresh, varied and more than the popular list."""
    x = Inputs(spark, root, P)
    return slate_history.slate_acceptance_report(x.slates, x.items, x.popularity)


def current_slates(spark: SparkSession, root: str) -> DataFrame:
    """Lookup table of each resident's latest sound slate: built from earlier batches, then refreshed by the newest."""
    x = Inputs(spark, root, P)
    out = new_run_folder(spark, "current_slates")
    sound = spark.read.parquet(write_table(slate_history.sound_slates(x.slates, x.catalogue), os.path.join(out, "sound")))
    newest = sound.agg(F.max("batch_id")).first()[0]
    first = os.path.join(out, "lookup-0")
    slate_history.refresh_lookup(spark, sound.where(~F.col("batch_id").eqNullSafe(newest)), first)
    return slate_history.refresh_lookup(spark, sound.where(F.col("batch_id") == newest), os.path.join(out, "lookup-1"), first)


def rerank_latest_batch(spark: SparkSession, root: str) -> DataFrame:
    """The latest batch in the order of what residents would open if all programs stood first."""
    x = Inputs(spark, root, P)
    return position_bias.rerank_latest_batch(x.slates, x.slate_events)


# ----------------------------------------------------------------- model

def similar_programs(spark: SparkSession, root: str) -> DataFrame:
    """For each program the ten that the same residents engage with most: the list for its page."""
    return similarity.similar_programs(Inputs(spark, root, P).confidence)


def hybrid_user_state(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, P).user_state


def content_affinity(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, P).affinity


def cold_start_scores(spark: SparkSession, root: str) -> DataFrame:
    return Inputs(spark, root, P).cold_scores


def svd_reconstruction(spark: SparkSession, root: str) -> DataFrame:
    """Exact rank-k truncated SVD of the confidence matrix, fitted at every train cell."""
    x = Inputs(spark, root, P)
    fit = factors.fit_factors(x.confidence, P.n_factors, P.seed)
    return factors.fitted_cells(x.confidence, fit, factors.user_factors(x.confidence, fit))


def svd_explained_variance(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    fit = factors.fit_factors(x.confidence, P.n_factors, P.seed)
    return factors.explained_variance(factors.user_factors(x.confidence, fit), x.confidence, fit.k)


def svd_subspace_iteration(spark: SparkSession, root: str) -> DataFrame:
    """Top singular values by block subspace iteration (at most 20 passes)."""
    x = Inputs(spark, root, P)
    fit, _ = factors.subspace_iteration(x.confidence, P.n_factors, max_passes=20, seed=P.seed)
    return spark.createDataFrame([(j + 1, float(s)) for j, s in enumerate(fit.sigma)], "j int, sigma double")


# -------------------------------------------------------------- requests

def reject_bad_requests(spark: SparkSession, root: str) -> DataFrame:
    return req.reject_bad_requests(Inputs(spark, root, P).requests, P)


def request_strategy_mix(spark: SparkSession, root: str) -> DataFrame:
    x = Inputs(spark, root, P)
    return req.request_strategy_mix(x.requests, x.user_state, P)


def serve_requests_from_batches(spark: SparkSession, root: str) -> DataFrame:
    """Answer each request from the resident's latest slate at that moment, with the slate's age."""
    x = Inputs(spark, root, P)
    return serving.serve_from_slates(x.requests, x.slates, x.popularity, x.items, P)


# ------------------------------------------------------- whole pipeline

def _batch_id() -> str:
    """Batch and model version named after the data cut-off, so reruns agree."""
    return P.as_of.strftime("%Y%m%d-%H%M%S")


def train_hybrid_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit and register the hybrid model; returns its registry row."""
    x = Inputs(spark, root, P)
    store = os.path.join(new_run_folder(spark, "train"), "models")
    pipeline.train_hybrid_model(x, store, _batch_id(), P)
    return lineage.model_versions(spark, store).select("version", "revision", "created_at", "metadata")


def batch_recommendations(spark: SparkSession, root: str) -> DataFrame:
    """Top-20 unseen programs for every train resident from the fitted hybrid model."""
    x = Inputs(spark, root, P)
    folder = new_run_folder(spark, "batch")
    store = os.path.join(folder, "models")
    model = pipeline.store_model(x, store, _batch_id(), P)
    recs = pipeline.batch_recommendations(x, model, _batch_id(), store, P).drop("route")
    recs.write.mode("overwrite").parquet(os.path.join(folder, "slates"))
    return spark.read.parquet(os.path.join(folder, "slates"))


def evaluate_model(spark: SparkSession, root: str) -> DataFrame:
    """Fit the hybrid model and report its ranking quality on held-out rows."""
    x = Inputs(spark, root, P)
    folder = new_run_folder(spark, "evaluate_model")
    model = pipeline.fit_model(x, P)
    model.version = _batch_id()
    summary, sweep, cold = pipeline.evaluate_model(x, model, P)
    summary.write.mode("overwrite").parquet(os.path.join(folder, "evaluation"))
    sweep.write.mode("overwrite").json(os.path.join(folder, "k_sweep"))
    cold.write.mode("overwrite").json(os.path.join(folder, "cold_start"))
    return spark.read.parquet(os.path.join(folder, "evaluation"))


def recommend_batch_run(spark: SparkSession, root: str) -> DataFrame:
    """Run the whole batch and return its one-row summary (a refused batch is not published)."""
    folder = new_run_folder(spark, "batch_run")
    result = pipeline.run(spark, root, folder, _batch_id(), P, raise_on_block=False,
                          generated_at=P.as_of.strftime("%Y-%m-%dT%H:%M:%S"))
    return pipeline.summary_frame(spark, result)


def run_stage_timings(spark: SparkSession, root: str) -> DataFrame:
    """Wall time and rows of each stage of one whole batch run, also added to the history of timings."""
    folder = new_run_folder(spark, "timed_run")
    return timings.timed_run(spark, root, os.path.join(folder, "run"), _batch_id(), os.path.join(folder, "timings"), P)


def tune_model(spark: SparkSession, root: str) -> DataFrame:
    """Ranking quality of the hybrid model over a grid of ranks and half-lives, the best setting marked."""
    return tuning.tune(Inputs(spark, root, P), new_run_folder(spark, "tuning"), params=P)


def retrain_or_keep(spark: SparkSession, root: str) -> DataFrame:
    """Train June's model and let it take over from May's only if it ranks June's new engagements better."""
    may, june = (datetime(2026, month, 1, tzinfo=timezone.utc) for month in (5, 6))
    return replay.retrain_or_keep(Inputs(spark, root, P), new_run_folder(spark, "retrain"), may, june)


def backtest_by_quarter(spark: SparkSession, root: str) -> DataFrame:
    """Quality of the popular lists and the hybrid model that each past quarter would have started with."""
    return replay.backtest_by_quarter(Inputs(spark, root, P), new_run_folder(spark, "backtest"))


# ------------------------------------------------------------- sketches

def approx_profile_quantiles(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_profile_quantiles(Inputs(spark, root, P).ratings)


def approx_item_reach(spark: SparkSession, root: str) -> DataFrame:
    return sketches.approx_item_reach(Inputs(spark, root, P).clean)


def heavy_hitter_programs(spark: SparkSession, root: str) -> DataFrame:
    return sketches.heavy_hitter_programs(Inputs(spark, root, P).clean)
