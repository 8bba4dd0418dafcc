"""Quality rules on repetition inside a document.

A suffix array over a document's words yields every maximal repeated
substring.  The union of their spans and the longest of them decide, beside
two base rules, whether the document is kept.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.arrow_text import slices_by_bytes, split_words
from civicrank.llm.suffix_repeats import covered, longest_repeats
from civicrank.session import ship_library

SLICE_BYTES = 4 << 20


@dataclass(frozen=True)
class RepetitionLimits:
    """What a kept document must satisfy.

    ``min_words`` words at least; at most ``max_window_percent`` of them in
    repeated windows of ``window`` words.  Repeats of ``min_repeat`` words or
    more cover at most ``max_covered`` of the text, and the longest of them
    is at most ``max_longest`` of the text.
    """

    min_words: int = 50
    window: int = 3
    max_window_percent: int = 50
    min_repeat: int = 10
    max_covered: float = 0.3
    max_longest: float = 0.2


REPORT = ("n_words long, word_chars long, n_symbols long, n_dup_lines long, n_repeat_words long, "
          "base_failed boolean, kept boolean, n_covered_words long, longest_repeat long")


def assess(texts: pa.Array, limits: RepetitionLimits = RepetitionLimits()) -> dict[str, np.ndarray]:
    """The columns of ``REPORT`` for each text."""
    texts = pc.fill_null(texts, "")
    words, n_words = split_words(texts)
    owner = np.repeat(np.arange(len(texts)), n_words)
    codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    repeats = longest_repeats(codes, owner)
    per_text = lambda values: np.bincount(owner, weights=values, minlength=len(texts)).astype(np.int64)
    in_windows = per_text(covered(repeats, limits.window))
    in_repeats = per_text(covered(repeats, limits.min_repeat))
    longest = np.zeros(len(texts), np.int64)
    np.maximum.at(longest, owner, repeats)
    failed = (n_words < limits.min_words) | (100 * in_windows > limits.max_window_percent * n_words)
    long_repeat = (longest >= limits.min_repeat) & (longest > limits.max_longest * n_words)
    return {
        "n_words": n_words,
        "word_chars": per_text(pc.utf8_length(words).to_numpy(zero_copy_only=False)),
        "n_symbols": pc.count_substring_regex(texts, "[#*$%&|<>]").to_numpy(zero_copy_only=False).astype(np.int64),
        "n_dup_lines": _repeated_lines(texts),
        "n_repeat_words": in_windows,
        "base_failed": failed,
        "kept": ~(failed | (in_repeats > limits.max_covered * n_words) | long_repeat),
        "n_covered_words": in_repeats,
        "longest_repeat": longest,
    }


def _repeated_lines(texts: pa.Array) -> np.ndarray:
    """Lines with a word that equal an earlier line of their text."""
    lists = pc.split_pattern(texts, "\n")
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    lines = lists.flatten()
    filled = pc.not_equal(pc.ascii_trim_whitespace(lines), "")
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    codes = lines.filter(filled).dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64)
    different = np.unique(owner * (len(codes) + 1) + codes) // (len(codes) + 1)
    return np.bincount(owner, minlength=len(texts)) - np.bincount(different, minlength=len(texts))


def repetition_report(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text: str = "text",
                      key: str = "doc_id") -> DataFrame:
    """One row of figures and the verdict for every document.

    A null or empty text has no words and fails the base rules.  Repeated
    rows are judged each on its own; columns other than ``key`` and ``text``
    are not read, so their names cannot clash with the report's.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(key), F.col(text).alias("_text"))

    def report(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "_text", SLICE_BYTES):
                found = assess(part.column(1), limits)
                yield pa.RecordBatch.from_arrays([part.column(0), *map(pa.array, found.values())], [key, *found])

    return rows.mapInArrow(report, f"`{key}` {rows.schema[0].dataType.simpleString()}, {REPORT}")


def drop_repetitive(docs: DataFrame, limits: RepetitionLimits = RepetitionLimits(), text: str = "text") -> DataFrame:
    """The rows of ``docs`` whose text passes all rules, with all their columns unchanged."""
    ship_library(docs.sparkSession)

    def keep(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, text, SLICE_BYTES):
                yield part.filter(pa.array(assess(part.column(text), limits)["kept"]))

    return docs.mapInArrow(keep, docs.schema)


def document_repetition(spark: SparkSession, folder: str) -> DataFrame:
    """Repetition figures and verdict of every document."""
    return repetition_report(spark.read.parquet(f"{folder}/documents.parquet"))
