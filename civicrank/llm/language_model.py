"""A hidden Markov language model of a corpus, and the exact likelihood of every text under it.

States emit word classes, and a class emits its words by their smoothed
corpus counts, so the model stays small while the counts cover every word.
Frequent words are a class of their own; the others are classed by their last
letters.  Baum-Welch counts are summed over all partitions in every pass; the
forward recursion then gives each text's probability.

Words come in three bounded or distributed parts: the classes and the
frequent words, whose numbers are limited by their share of the corpus, are
sent to all tasks; counts of rare words are joined to the texts.
"""

from __future__ import annotations

import zlib
from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm import hidden_markov
from civicrank.llm.arrow_text import slices_by_bytes, split_words
from civicrank.session import ship_library
from civicrank.sources.sinks import new_run_folder

#: Words with at least one of so many tokens are held by every task, so there are no more of them than that.
FREQUENT = 1_000_000
#: Likewise for words that are a class of their own.
OWN_CLASS = 32_768
ENDINGS = 8_192
SMOOTHING = 0.1
SLICE_BYTES = 16 << 20


@dataclass(frozen=True)
class Training:
    """``states`` of the model and ``passes`` of Baum-Welch over all training texts."""

    states: int = 8
    passes: int = 4


def ending_class(words: pa.Array) -> pa.Array:
    """A number below ``ENDINGS`` from the last three letters of each word."""
    endings = pc.utf8_slice_codeunits(words, -3).dictionary_encode()
    numbers = np.array([zlib.crc32(e.encode()) % ENDINGS for e in endings.dictionary.to_pylist()], np.int32)
    return pa.array(numbers[endings.indices.to_numpy(zero_copy_only=False)])


def _lower_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    words, counts = split_words(texts)
    return pc.ascii_lower(words), counts


def word_counts(texts: DataFrame) -> DataFrame:
    """``(word, ending, count)`` over all texts in the column ``_text``."""

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "_text", SLICE_BYTES):
                found = pc.value_counts(_lower_words(part.column(0))[0])
                words = found.field(0)
                yield pa.RecordBatch.from_arrays([words, ending_class(words), found.field(1)], ["word", "ending", "count"])

    return texts.select("_text").mapInArrow(count, "word string, ending int, count long").groupBy("word", "ending").agg(
        F.sum("count").alias("count"))


@dataclass
class Vocabulary:
    """Frequent words with their counts and classes, and the size of every class."""

    words: pa.Array
    counts: np.ndarray
    classes: np.ndarray
    totals: np.ndarray
    kinds: np.ndarray
    tokens: int
    distinct: int

    @property
    def end(self) -> int:
        return len(self.totals) - 1

    @classmethod
    def from_counts(cls, counts: DataFrame, texts: int) -> Vocabulary:
        """Summarise a table of word counts; every text adds one end token."""
        spoken, distinct = counts.agg(F.sum("count"), F.count("*")).first()
        tokens = (spoken or 0) + texts
        frequent = counts.where(F.col("count") * FREQUENT >= tokens).orderBy(F.desc("count"), "word").toArrow()
        number = frequent["count"].to_numpy()
        own = int((number * OWN_CLASS >= tokens).sum())
        rest = counts.where(F.col("count") * OWN_CLASS < tokens).groupBy("ending").agg(
            F.sum("count").alias("count"), F.count("*").alias("kinds")).toArrow()
        totals, kinds = np.zeros(own + ENDINGS + 1), np.zeros(own + ENDINGS + 1)
        totals[:own], kinds[:own] = number[:own], 1
        at = own + rest["ending"].to_numpy()
        totals[at], kinds[at] = rest["count"].to_numpy(), rest["kinds"].to_numpy()
        totals[-1], kinds[-1] = texts, min(texts, 1)
        classes = own + frequent["ending"].to_numpy()
        classes[:own] = np.arange(own)
        return cls(frequent["word"].combine_chunks(), number, classes, totals, kinds, tokens, distinct + int(texts > 0))

    def encode(self, texts: pa.Array) -> dict[str, pa.Array]:
        """Classes of each text's words and end as bytes, figures of its frequent words, and its other words."""
        words, n_words = _lower_words(texts)
        place = pc.fill_null(pc.index_in(words, value_set=self.words), -1).to_numpy(zero_copy_only=False)
        rare = place < 0
        others = words.filter(pa.array(rare))
        own = len(self.totals) - ENDINGS - 1
        classes = self.classes[place] if len(self.classes) else np.zeros(len(place), np.int64)
        classes[rare] = own + ending_class(others).to_numpy(zero_copy_only=False)
        owner = np.repeat(np.arange(len(n_words)), n_words)
        ends = np.cumsum(n_words + 1)
        codes = np.full(int(ends[-1]), self.end, np.uint16)
        codes[np.arange(len(words)) + owner] = classes
        logs = np.log10(np.append(self.counts, 0) + SMOOTHING)
        logs[-1] = 0
        n_rare = np.bincount(owner[rare], minlength=len(n_words))
        cuts = lambda sizes: pa.array(np.insert(np.cumsum(sizes), 0, 0).astype(np.int32))
        return {
            "n_tokens": pa.array(n_words + 1),
            "n_frequent": pa.array(n_words - n_rare),
            "log_counts": pa.array(np.bincount(owner, logs[place], len(n_words))),
            "codes": pa.Array.from_buffers(pa.binary(), len(n_words), [None, cuts(2 * (n_words + 1)).buffers()[1], pa.py_buffer(codes)]),
            "rare": pa.ListArray.from_arrays(cuts(n_rare), others),
        }

    def log_sizes(self) -> np.ndarray:
        """For each class, log10 of what a smoothed word count is divided by."""
        return np.log10(self.totals + SMOOTHING * (self.kinds + 1))


def _sequences(batch: pa.RecordBatch) -> Iterator[tuple[np.ndarray, np.ndarray, pa.RecordBatch]]:
    """Codes and lengths of the sequences in a batch, with the rows they come from."""
    for part in slices_by_bytes(batch, "codes", SLICE_BYTES):
        column = part.column("codes")
        lengths = pc.binary_length(column).to_numpy(zero_copy_only=False).astype(np.int64) // 2
        yield np.frombuffer(b"".join(column.to_pylist()), np.uint16), lengths, part


def _single(model: hidden_markov.Model) -> hidden_markov.Model:
    return hidden_markov.Model(*(x.astype(np.float32) for x in (model.start, model.moves, model.emits)))


def fit(encoded: DataFrame, totals: np.ndarray, training: Training) -> hidden_markov.Model:
    """Baum-Welch over all rows of ``encoded``.

    Every task returns its expected counts by symbol, Spark adds them up, and
    the driver receives one row per class.
    """
    states = training.states
    names = [f"s{k}" for k in range(states)]
    schema = "symbol int, " + ", ".join(f"{name} double" for name in names)
    model = _single(hidden_markov.first_model(totals, states))
    prior = (totals + SMOOTHING) / (totals + SMOOTHING).sum()
    for _ in range(training.passes):
        shared = encoded.sparkSession.sparkContext.broadcast(model)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            first, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros((states, len(totals)))
            for batch in batches:
                for codes, lengths, _ in _sequences(batch):
                    for total, part in zip((first, moves, emits), hidden_markov.expected_counts(shared.value, codes, lengths)):
                        total += part
            table = np.concatenate([emits, moves.T, first[:, None]], axis=1)
            used = np.flatnonzero(table.any(axis=0))
            yield pa.RecordBatch.from_arrays([pa.array(used.astype(np.int32)), *(pa.array(row[used]) for row in table)],
                                             ["symbol", *names])

        sums = encoded.select("codes").mapInArrow(count, schema).groupBy("symbol").agg(
            *(F.sum(name).alias(name) for name in names)).toArrow()
        table = np.zeros((states, len(totals) + states + 1))
        table[:, sums["symbol"].to_numpy()] = np.stack([sums[name].to_numpy() for name in names])
        model = _single(hidden_markov.improved(
            table[:, -1], table[:, len(totals):-1].T, table[:, :len(totals)], prior))
        shared.unpersist()
    return model


def score_texts(docs: DataFrame, held_out: F.Column, training: Training = Training(), text: str = "text",
                key: str = "doc_id") -> DataFrame:
    """Log10 probability of every text under a model of those that aren't held out.

    ``(doc_id, held_out, n_tokens, n_known, train_tokens, base_score, score)``.
    Letters A to Z count as lower case, and an end token follows the last
    word.  ``base_score`` is that of single smoothed word counts.  Null and
    empty texts consist of the end alone.  A null ``held_out`` counts as
    false.  Repeated rows count and are scored each.
    """
    spark = docs.sparkSession
    ship_library(spark)
    folder = new_run_folder(spark, "language-model")
    rows = docs.select(F.col(key).alias("key"), F.coalesce(held_out, F.lit(False)).alias("held_out"), F.col(text).alias("_text"))
    learnt = rows.where("not held_out")
    word_counts(learnt).write.parquet(f"{folder}/words")
    counts = spark.read.parquet(f"{folder}/words")
    vocabulary = Vocabulary.from_counts(counts, learnt.count())
    shared = spark.sparkContext.broadcast(vocabulary)
    fields = "n_tokens long, n_frequent long, log_counts double, codes binary, rare array<string>"

    def encode(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "_text", SLICE_BYTES):
                found = shared.value.encode(part.column(2))
                yield pa.RecordBatch.from_arrays([part.column(0), part.column(1), *found.values()], ["key", "held_out", *found])

    kind = rows.schema["key"].dataType.simpleString()
    rows.mapInArrow(encode, f"key {kind}, held_out boolean, {fields}").withColumn(
        "row", F.monotonically_increasing_id()).write.parquet(f"{folder}/texts")
    encoded = spark.read.parquet(f"{folder}/texts")
    model = fit(encoded.where("not held_out"), vocabulary.totals, training)
    final = spark.sparkContext.broadcast((model, vocabulary.log_sizes()))

    def score(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        model, log_sizes = final.value
        for batch in batches:
            for codes, lengths, part in _sequences(batch):
                owner = np.repeat(np.arange(len(lengths)), lengths)
                within = np.bincount(owner, log_sizes[codes], len(lengths))
                found = hidden_markov.log10_likelihoods(model, codes, lengths) - within
                yield pa.RecordBatch.from_arrays([part.column(0), pa.array(found)], ["row", "class_score"])

    rare = encoded.select("row", F.explode("rare").alias("word")).join(
        counts.where(F.col("count") * FREQUENT < vocabulary.tokens).select("word", "count"), "word", "left")
    rare = rare.groupBy("row").agg(F.sum(F.log10(F.coalesce("count", F.lit(0)) + SMOOTHING)).alias("log_rare"),
                                   F.count("count").alias("n_rare"))
    scores = encoded.select("row", "codes").mapInArrow(score, "row long, class_score double")
    end = vocabulary.totals[-1]
    logs = F.col("log_counts") + F.coalesce("log_rare", F.lit(0.0)) + float(np.log10(end + SMOOTHING))
    size = float(np.log10(vocabulary.tokens + SMOOTHING * (vocabulary.distinct + 1)))
    return encoded.drop("codes", "rare").join(scores, "row").join(rare, "row", "left").select(
        F.col("key").alias(key), "held_out", "n_tokens",
        (F.col("n_frequent") + F.coalesce("n_rare", F.lit(0)) + int(end > 0)).alias("n_known"),
        F.lit(vocabulary.tokens).cast("long").alias("train_tokens"), (logs - size * F.col("n_tokens")).alias("base_score"),
        (F.col("class_score") + logs).alias("score"))


def document_scores(spark: SparkSession, folder: str) -> DataFrame:
    """Scores of all documents; a tenth of them, by a hash of the id, is held out of training."""
    held_out = F.crc32(F.col("doc_id").cast("string").cast("binary")) % 10 == 0
    return score_texts(spark.read.parquet(f"{folder}/documents.parquet"), held_out)
