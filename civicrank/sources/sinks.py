"""Writers for reports, tables and the run's storage folders.

Large results are always written by Spark from the executors.  Reports are
documents of a few dozen values that the gates already hold on the driver;
they are written as one JSON document through Spark's text writer so that
the same code works for local folders and for shared cluster storage.
"""

from __future__ import annotations

import json
import os
import uuid

from pyspark.sql import DataFrame, SparkSession


def write_json_report(spark: SparkSession, folder: str | None, name: str, doc: dict) -> str | None:
    """Write one small report document as ``<folder>/<name>`` (a text dataset)."""
    if folder is None:
        return None
    path = os.path.join(folder, name)
    text = json.dumps(doc, default=str, sort_keys=True)
    spark.createDataFrame([(text,)], "value string").coalesce(1).write.mode("overwrite").text(path)
    return path


def read_json_report(spark: SparkSession, path: str) -> dict:
    rows = spark.read.text(path).collect()
    return json.loads("".join(r.value for r in rows))


def write_table(df: DataFrame, path: str, mode: str = "overwrite", partition_by: list | None = None) -> str:
    w = df.write.mode(mode)
    if partition_by:
        w = w.partitionBy(*partition_by)
    w.parquet(path)
    return path


def path_exists(spark: SparkSession, path: str) -> bool:
    """Whether a path exists, in whatever store Spark reads it from."""
    p = spark.sparkContext._jvm.org.apache.hadoop.fs.Path(path)
    return p.getFileSystem(spark.sparkContext._jsc.hadoopConfiguration()).exists(p)


def read_stage(spark: SparkSession, path: str) -> DataFrame:
    """A stored stage; an error if its table is missing or was not written to the end."""
    if not path_exists(spark, os.path.join(path, "_SUCCESS")):
        raise FileNotFoundError(f"no complete stage output at {path}")
    return spark.read.parquet(path)


def scratch_root(spark: SparkSession) -> str:
    """Shared folder for a job's intermediate and output tables.

    It is the folder the cluster names in ``spark.checkpoint.dir``.  When that
    setting is absent and Spark runs in local mode (one machine, as in tests),
    a fresh temporary folder is created and registered as the checkpoint
    folder; on a cluster the setting is required.
    """
    root = spark.conf.get("spark.checkpoint.dir", None)
    if not root:
        jdir = spark.sparkContext._jsc.sc().getCheckpointDir()
        if jdir.isDefined():
            root = jdir.get()
    if not root:
        master = spark.sparkContext.master
        if not master.startswith("local"):
            raise RuntimeError("set spark.checkpoint.dir to a shared folder for job outputs")
        import tempfile
        root = tempfile.mkdtemp(prefix="civicrank-")
        spark.sparkContext.setCheckpointDir(root)
    return root


def new_run_folder(spark: SparkSession, job: str) -> str:
    """A fresh folder below the scratch root for one run of one job."""
    return os.path.join(scratch_root(spark), "runs", f"{job}-{uuid.uuid4().hex[:12]}")
