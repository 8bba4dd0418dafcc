"""Shared lazy inputs of the jobs: tables, catalogue, clean rows, split.

Building an ``Inputs`` does not run anything; each property returns the
DataFrame plan for that stage, composed from the operators, and is built
once per ``Inputs``.  Stages that feed several branches of a job (the split,
the feature tables, popularity, the truth pairs) are written once as tables
in the shared scratch folder and read back: each is computed once per job,
later plans stay small for the optimizer, and the lineage is cut.
"""

from __future__ import annotations

import os
from collections.abc import Callable
from functools import cached_property

from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.config import Params
from civicrank.operators import catalogue as cat
from civicrank.operators import evaluation, features, hybrid, prepare, quality
from civicrank.sources.sinks import new_run_folder, read_stage
from civicrank.sources.tables import Tables


class Inputs:
    def __init__(self, spark: SparkSession, root: str, params: Params = Params(),
                 materialize: bool = True, stage_dir: str | None = None, resume: bool = False):
        self.spark = spark
        self.root = root
        self.params = params
        self.tables = Tables(spark, root)
        self.materialize = materialize
        # Where kept stages are written: a given folder (a run's own output
        # folder) or a fresh folder below the shared scratch folder.
        self._folder: str | None = stage_dir
        # A resumed run reads all kept stages from the folder and computes none.
        self.resume = resume

    def _keep(self, make: Callable[[], DataFrame], name: str) -> DataFrame:
        """Write a stage that several branches read as a table and read it back.

        The table lives below the shared scratch folder (``spark.checkpoint.dir``),
        so later plans start from a small leaf instead of repeating the whole
        upstream lineage, and a lost executor does not force recomputing it.
        """
        if not self.materialize:
            return make()
        if self._folder is None:
            self._folder = new_run_folder(self.spark, "stages")
        path = os.path.join(self._folder, name)
        if self.resume:
            return read_stage(self.spark, path)
        make().write.mode("overwrite").parquet(path)
        return self.spark.read.parquet(path)

    def keep_all(self) -> None:
        """Write every stage that later steps of a run read, so that it can be resumed without the raw tables."""
        for name in ("items", "truth", "state", "confidence", "content", "users", "popularity", "history", "user_state", "cold_scores"):
            getattr(self, name)

    @cached_property
    def ratings(self) -> DataFrame:
        return self.tables.ratings

    @cached_property
    def catalogue(self) -> DataFrame:
        return self.tables.catalogue

    @cached_property
    def genres(self) -> DataFrame:
        return self.tables.genres

    @cached_property
    def items(self) -> DataFrame:
        """One row per program with its name and primary category."""
        return self._keep(lambda: cat.catalogue_items(self.catalogue, self.genres, self.params.n_genre_positions), "items")

    @cached_property
    def clean(self) -> DataFrame:
        return quality.clean_interactions(self.ratings, self.catalogue, self.params)

    @cached_property
    def standard(self) -> DataFrame:
        return prepare.standardize(self.clean)

    @cached_property
    def split(self) -> DataFrame:
        """Standardized rows with their split; train and test feed most later stages."""
        return self._keep(lambda: prepare.temporal_split(self.standard, self.params), "split")

    @cached_property
    def train(self) -> DataFrame:
        return prepare.train_rows(self.split)

    @cached_property
    def test(self) -> DataFrame:
        return prepare.test_rows(self.split)

    @cached_property
    def truth(self) -> DataFrame:
        return self._keep(lambda: prepare.ground_truth(self.split), "truth")

    # ------------------------------------------------------------ features

    @cached_property
    def state(self) -> DataFrame:
        return self._keep(lambda: features.feature_state(self.train, self.items), "state")

    @cached_property
    def confidence(self) -> DataFrame:
        return self._keep(lambda: features.confidence_matrix(self.train, self.state, self.params), "confidence")

    @cached_property
    def content(self) -> DataFrame:
        return self._keep(lambda: features.item_content(self.train, self.items, self.state), "content")

    @cached_property
    def users(self) -> DataFrame:
        return self._keep(lambda: features.user_features(self.train, self.items, self.state, self.params), "users")

    @cached_property
    def popularity(self) -> DataFrame:
        return self._keep(lambda: features.popularity_scores(self.confidence), "popularity")

    @cached_property
    def history(self) -> DataFrame:
        """Train rows per user (every train cell has positive confidence)."""
        return self._keep(lambda: self.train.groupBy("user_id").agg(F.count(F.lit(1)).alias("history")), "history")

    # --------------------------------------------------------------- slates

    @cached_property
    def published(self) -> DataFrame:
        """Published slates as stored, exact repeats included."""
        return self.tables.published_slates

    @cached_property
    def slates(self) -> DataFrame:
        """Published slates with exact repeats counted once."""
        return evaluation.dedupe_slates(self.published)

    @cached_property
    def runs(self) -> DataFrame:
        return self.tables.model_runs

    # ---------------------------------------------------------------- model

    @cached_property
    def user_state(self) -> DataFrame:
        return self._keep(lambda: hybrid.hybrid_user_state(self.confidence, self.users, self.params), "user_state")

    @cached_property
    def affinity(self) -> DataFrame:
        return self._keep(lambda: hybrid.content_affinity(self.content, self.users), "affinity")

    @cached_property
    def cold_scores(self) -> DataFrame:
        return self._keep(lambda: hybrid.cold_start_scores(self.affinity, self.popularity), "cold_scores")

    @cached_property
    def requests(self) -> DataFrame:
        return self.tables.rec_requests

    @cached_property
    def slate_events(self) -> DataFrame:
        return self.tables.slate_events

    @cached_property
    def program_windows(self) -> DataFrame:
        return self.tables.program_windows

    @cached_property
    def opt_outs(self) -> DataFrame:
        return self.tables.opt_outs
