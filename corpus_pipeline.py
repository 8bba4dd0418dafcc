"""Preparation of a training corpus in stages.

Each stage takes what the one before kept, is written as Parquet and read
again, so a lost executor repeats one stage at most.
"""

from __future__ import annotations

from pyspark.sql import DataFrame, SparkSession

from civicrank.llm.decontaminate import drop_contaminated
from civicrank.llm.line_dedup import drop_repeated_lines
from civicrank.llm.quality_rules import drop_repetitive
from civicrank.llm.simhash_dedup import drop_near_duplicates
from civicrank.llm.source_mixing import mix_sources
from civicrank.llm.storage import numbered
from civicrank.sources.sinks import new_run_folder


def quality(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents that are long enough and don't repeat themselves."""
    return drop_repetitive(docs)


def lines(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """All documents, each repeated run of lines left in one place only."""
    return drop_repeated_lines(docs)


def near_duplicates(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """One document of every group of near copies."""
    return drop_near_duplicates(docs, shingle=3, radius=3)


def decontamination(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """Documents without passages of the benchmark."""
    return drop_contaminated(docs, spark.read.parquet(f"{sf_dir}/benchmark.parquet"))


def mixture(spark: SparkSession, docs: DataFrame, sf_dir: str) -> DataFrame:
    """The documents of the mix, with the number of copies it takes of each and their words.

    These two columns replace columns ``copies`` and ``taken`` of the input.
    """
    rows, number = numbered(docs.drop("copies", "taken"))
    copies = mix_sources(rows, row=number).where("copies > 0").select(number, "copies", "taken")
    return rows.join(copies, number).drop(number)


STAGES = [
    ("quality rules", quality),
    ("line dedup", lines),
    ("near duplicates", near_duplicates),
    ("benchmark decontamination", decontamination),
    ("source mixing", mixture),
]


def run(spark: SparkSession, sf_dir: str) -> DataFrame:
    """Apply all stages to the documents."""
    docs = spark.read.parquet(f"{sf_dir}/documents.parquet")
    folder = new_run_folder(spark, "corpus")
    for number, (_, stage) in enumerate(STAGES):
        stage(spark, docs, sf_dir).write.parquet(f"{folder}/{number}")
        docs = spark.read.parquet(f"{folder}/{number}")
    return docs
