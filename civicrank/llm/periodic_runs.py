"""Runs of words that repeat with a fixed period, and texts without their later periods.

A run with period p that holds two periods or more covers two neighbouring
multiples of p, which hold the same word.  For each p only these places are
looked at, n / p of them in a text of n words.  Common extensions in both
directions, read from a recompression grammar, then give the exact run around
each candidate.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame
from pyspark.sql import functions as F

from civicrank.llm.arrow_text import slices_by_bytes, split_words
from civicrank.llm.recompression import Grammar
from civicrank.session import ship_library

MIN_LENGTH = 12
SLICE_BYTES = 4 << 20
#: Candidate places looked at together.
CHUNK = 1 << 20


def _candidates(codes: np.ndarray, longest: int) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """``(places, periods)``: multiples of each period up to ``longest`` that may lie in a run."""
    low = 1
    while low <= longest:
        high = low + 1
        count = (len(codes) - 1) // low
        while high <= longest and count + (len(codes) - 1) // high <= CHUNK:
            count += (len(codes) - 1) // high
            high += 1
        periods = np.arange(low, high, dtype=np.int32)
        counts = (len(codes) - 1) // periods
        period = np.repeat(periods, counts)
        place = (np.arange(count, dtype=np.int32) - np.repeat(np.cumsum(counts, dtype=np.int32) - counts, counts)) * period
        equal = codes[place] == codes[place + period]
        place, period = place[equal], period[equal]
        # The stretch of agreeing words is a period long at least, so it also holds one of two places around the middle.
        middle = place + period // 2
        near = codes[middle] == codes[np.minimum(middle + period, len(codes) - 1)]
        near |= codes[np.maximum(middle - period, 0)] == codes[middle]
        yield place[near], period[near]
        low = high


def find_runs(codes: np.ndarray, sizes: np.ndarray, min_length: int = MIN_LENGTH) -> np.ndarray:
    """Rows ``(text, start, length, period)`` of all maximal runs, in this order, with their smallest period.

    ``codes`` holds the words of all texts as numbers from 0, ``sizes`` the number
    of words of each text.  A run has ``min_length`` words and two periods at
    least.
    """
    if not len(codes):
        return np.zeros((0, 4), np.int64)
    owner = np.repeat(np.arange(len(sizes)), sizes)
    first = np.cumsum(sizes) - sizes + np.arange(len(sizes)) + 1
    walled = np.empty(len(codes) + len(sizes) + 1, np.int32)
    walled[np.append(first - 1, len(walled) - 1)] = int(codes.max()) + 1 + np.arange(len(sizes) + 1)
    walled[np.arange(1, len(codes) + 1) + owner] = codes
    grammar = Grammar(walled)
    found = [np.zeros((0, 3), np.int64)]
    for place, period in _candidates(walled, int(sizes.max()) // 2):
        after = grammar.extension(place, place + period, forward=True)
        before = grammar.extension(place, place + period, forward=False)
        run = (after + before >= period) & (after + before + period >= min_length)
        found.append(np.unique(np.stack((place - before, after + before + period, period), axis=1)[run], axis=0))
    runs = np.unique(np.concatenate(found), axis=0)
    smallest = np.append(True, (runs[1:, :2] != runs[:-1, :2]).any(axis=1))[:len(runs)]
    runs = runs[smallest]
    text = np.searchsorted(first, runs[:, 0], side="right") - 1
    out = np.column_stack((text, runs[:, 0] - first[text], runs[:, 1:]))
    return out[np.lexsort((out[:, 3], out[:, 1], out[:, 0]))]


def _collapsed(words: pa.Array, sizes: np.ndarray, runs: np.ndarray) -> pa.Array:
    """The texts' words outside of later periods, joined by one space."""
    begin = np.cumsum(sizes) - sizes
    change = np.zeros(len(words) + 1, np.int64)
    np.add.at(change, begin[runs[:, 0]] + runs[:, 1] + runs[:, 3], 1)
    np.subtract.at(change, begin[runs[:, 0]] + runs[:, 1] + runs[:, 2], 1)
    stays = np.cumsum(change[:-1]) == 0
    left = np.append(0, np.cumsum(stays))[np.append(begin, len(words))]
    return pc.binary_join(pa.ListArray.from_arrays(left.astype(np.int32), words.filter(pa.array(stays))), " ")


def periodic_runs(docs: DataFrame, min_length: int = MIN_LENGTH, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, n_words, runs, collapsed)`` for every document.

    ``runs`` lists start (word number from 0), length and period of every
    maximal run, by start, then period.  ``collapsed`` is the text with only
    the first period of each run, its words joined by one space.  Null and
    empty texts have no words, no runs and an empty text.  Repeated rows are
    answered each; other columns are not read.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(key), F.col(text).alias("_text"))
    run_type = pa.struct([("start", pa.int64()), ("length", pa.int64()), ("period", pa.int64())])

    def search(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "_text", SLICE_BYTES):
                words, sizes = split_words(part.column(1))
                codes = words.dictionary_encode().indices.to_numpy(zero_copy_only=False)
                runs = find_runs(codes, sizes, min_length)
                ends = np.append(0, np.cumsum(np.bincount(runs[:, 0], minlength=len(sizes)))).astype(np.int32)
                listed = pa.StructArray.from_arrays([pa.array(column) for column in runs[:, 1:].T], fields=list(run_type))
                yield pa.RecordBatch.from_arrays(
                    [part.column(0), pa.array(sizes, pa.int64()), pa.ListArray.from_arrays(ends, listed),
                     _collapsed(words, sizes, runs)], [key, "n_words", "runs", "collapsed"])

    return rows.mapInArrow(search, f"`{key}` {rows.schema[0].dataType.simpleString()}, n_words long, "
                                   "runs array<struct<start:long,length:long,period:long>>, collapsed string")


def run_digests(found: DataFrame, key: str = "doc_id") -> DataFrame:
    """The longest run of every document (the first of equals), and digests of all runs and of the collapsed text."""
    best = F.array_max(F.transform("runs", lambda run: F.struct(
        run["length"].alias("length"), (-run["start"]).alias("start"), (-run["period"]).alias("period"))))
    listed = F.array_join(F.transform("runs", lambda run: F.concat(
        F.concat_ws(",", run["start"], run["length"], run["period"]), F.lit("\n"))), "")
    return found.withColumn("_best", best).select(
        key, F.size("runs").cast("long").alias("n_runs"), (-F.col("_best.start")).alias("start"),
        F.col("_best.length").alias("length"), (-F.col("_best.period")).alias("period"),
        F.expr("1000 * _best.length div -_best.period").alias("exponent_milli"),
        F.sha2(listed, 256).alias("runs_sha256"), F.sha2("collapsed", 256).alias("collapsed_sha256"))
