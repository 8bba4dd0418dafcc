"""Readers for the recommender's stored input tables.

Each table lives as ``<root>/<name>.parquet``.  Readers select only the
columns the recommender uses, so Parquet column pruning applies from the first
operator on, and give the later operators one place to find them.
"""

from __future__ import annotations

import os

from pyspark.sql import DataFrame, SparkSession

# Columns each input table must provide.
TABLE_COLUMNS = {
    "ratings": ["user_id", "item_id", "rating", "timestamp", "received_at"],
    "catalogue": ["item_id", "title", "start_date", "end_date", "info_url", "genre_flags"],
    "genres": ["position", "name"],
    "rec_requests": ["request_id", "user_id", "k", "requested_at"],
    "published_slates": [
        "batch_id", "user_id", "item_id", "rank", "score", "category",
        "model_version", "generated_at",
    ],
    "model_runs": [
        "version", "revision", "created_at", "n_users", "n_items", "n_factors",
        "data_fingerprint", "metrics", "k_sweep",
    ],
}


def table_path(root: str, name: str) -> str:
    return os.path.join(root, f"{name}.parquet")


def read_table(spark: SparkSession, root: str, name: str) -> DataFrame:
    """Read one stored table; known tables are narrowed to their used columns."""
    df = spark.read.parquet(table_path(root, name))
    cols = TABLE_COLUMNS.get(name)
    if cols:
        present = [c for c in cols if c in df.columns]
        df = df.select(*present)
    return df


class Tables:
    """Lazy accessor for the input tables below one folder."""

    def __init__(self, spark: SparkSession, root: str):
        self.spark = spark
        self.root = root

    def __getattr__(self, name: str) -> DataFrame:
        if name.startswith("_"):
            raise AttributeError(name)
        return read_table(self.spark, self.root, name)
