"""Cutting lineage through the shared checkpoint folder."""

from __future__ import annotations

from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.sources.sinks import new_run_folder, scratch_root


def kept(df: DataFrame) -> DataFrame:
    """``df`` computed once and stored in the folder named by ``spark.checkpoint.dir``.

    Later reads, also those after the loss of an executor, see the same rows.
    Spark removes the files with the frame if the session sets
    ``spark.cleaner.referenceTracking.cleanCheckpoints``.
    """
    scratch_root(df.sparkSession)
    return df.checkpoint()


def numbered(df: DataFrame) -> tuple[DataFrame, str]:
    """``df`` written to the shared folder with a number for every row, and the new column's name, which ``df`` doesn't use.

    Rows can then be chosen one by one, whatever their keys are.
    """
    name = "_row"
    while name.lower() in map(str.lower, df.columns):
        name += "_"
    folder = new_run_folder(df.sparkSession, "numbered")
    df.withColumn(name, F.monotonically_increasing_id()).write.parquet(folder)
    return df.sparkSession.read.parquet(folder), name
