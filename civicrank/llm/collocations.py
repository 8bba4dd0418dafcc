"""Phrases whose words occur together more often than apart.

Counting every phrase exactly would shuffle several times the corpus.  So a
first search finds all phrases that may be frequent, and a second pass counts
only these exactly.

The search works on hashes of phrases, divided by their leading bits into
parts.  Each part keeps a Misra-Gries summary: beyond its capacity it lowers
all counters together and drops those that reach zero.  The capacity is a
multiple of the part's mass over the threshold, so the counters cannot be
lowered as far as the threshold, and every frequent phrase survives.  What
survives is marked in a bit table of fixed size.  Short phrases come first,
and longer ones are only counted where all their shorter parts are marked.
Equal hashes and a full table let more phrases through, never fewer.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import Column, DataFrame, SparkSession, Window
from pyspark.sql import functions as F

from civicrank.llm.arrow_text import slices_by_bytes
from civicrank.llm.phrase_words import counted_phrases, phrase_hashes, read_words
from civicrank.llm.storage import kept
from civicrank.session import ship_library

THRESHOLD = 100
MOST_WORDS = 5
#: Sizes of phrases that are searched together.
LEVELS = ((1,), (2,), (3, 4, 5))
#: Counters of a summary for each one that the guarantee needs; more of them let fewer rare phrases pass.
SPARE = 8
#: The table of marks holds two to this power of bits.
MARK_BITS = 27
SLICE_BYTES = 8 << 20
PART_BYTES = 256 << 20
#: Counts that a task holds before it adds them up.
HELD_ROWS = 1 << 20
LEAST_PARTS = 256


def _group_seeds(langs: pa.Array) -> np.ndarray:
    return np.array([xxhash.xxh64_intdigest(lang) for lang in langs.to_pylist()], np.uint64)


def _marked(marks: np.ndarray, hashes: np.ndarray) -> np.ndarray:
    at = hashes >> np.uint64(64 - MARK_BITS)
    return marks[at >> np.uint64(3)] >> (at & np.uint64(7)).astype(np.uint8) & 1 > 0


def _possible(words, hashes: list[np.ndarray], size: int, marks: np.ndarray, known: int) -> np.ndarray:
    """Places where a phrase of ``size`` words begins whose parts of ``known`` words are all marked."""
    starts = words.starts(size)
    for at in range(size - known + 1) if known else ():
        starts = starts[_marked(marks, hashes[known - 1][starts + at])]
    return starts


def summarise(keys: np.ndarray, counts: np.ndarray, capacity: int) -> tuple[np.ndarray, np.ndarray, int]:
    """Merge counters of equal keys and keep ``capacity`` of them: ``(keys, counts, lowered by)``."""
    order = np.argsort(keys, kind="stable")
    keys, counts = keys[order], counts[order]
    first = np.flatnonzero(np.append(True, keys[1:] != keys[:-1])[:len(keys)])
    keys, counts = keys[first], np.add.reduceat(counts, first) if len(first) else counts
    if len(keys) <= capacity:
        return keys, counts, 0
    lower = int(np.partition(counts, len(counts) - capacity - 1)[len(counts) - capacity - 1])
    stays = counts > lower
    return keys[stays], counts[stays] - lower, lower


def _survivors(parts: Iterator[pa.RecordBatch], part_bits: int, threshold: int) -> Iterator[pa.RecordBatch]:
    """Marks of each part's possibly frequent phrases; the rows of a part follow each other."""
    def marks() -> pa.RecordBatch:
        low = np.uint64(32 - (MARK_BITS - part_bits))
        bits = np.zeros(1 << MARK_BITS - part_bits, np.uint8)
        bits[keys[counts + lowered >= threshold].astype(np.uint64) >> low] = 1
        return pa.RecordBatch.from_arrays([pa.array([part], pa.int64()), pa.array(
            [np.packbits(bits, bitorder="little").tobytes()], pa.binary())], ["part", "marks"])

    part = None
    for batch in parts:
        for row in range(batch.num_rows):
            number, mass, more, times = (batch.column(c)[row] for c in ("part", "mass", "keys", "counts"))
            if number.as_py() != part:
                if part is not None:
                    yield marks()
                part, lowered = number.as_py(), 0
                keys, counts = np.zeros(0, np.uint32), np.zeros(0, np.int64)
            capacity = SPARE * (mass.as_py() // threshold + 1)
            keys, counts, lower = summarise(np.append(keys, np.frombuffer(more.as_buffer(), np.uint32)), np.append(
                counts, np.frombuffer(times.as_buffer(), np.uint32).astype(np.int64)), capacity)
            lowered += lower
    if part is not None:
        yield marks()


def _search(rows: DataFrame, marks: np.ndarray, sizes: tuple[int, ...], known: int, threshold: int, part_bits: int) -> np.ndarray:
    """``marks`` with those of all phrases of the given sizes that may occur ``threshold`` times."""
    shared = rows.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for piece in slices_by_bytes(batch, "_text", SLICE_BYTES):
                words = read_words(piece.column("_text"))
                hashes = phrase_hashes(words, _group_seeds(piece.column("_lang")), max(sizes))
                found = np.concatenate([hashes[size - 1][_possible(words, hashes, size, shared.value, known)] for size in sizes])
                keys, counts = np.unique(found >> np.uint64(32 - part_bits), return_counts=True)
                part = (keys >> np.uint64(32)).astype(np.int64)
                edges = np.append(np.flatnonzero(np.append(True, part[1:] != part[:-1])[:len(part)]), len(part))
                keys, counts = keys.astype(np.uint32), counts.astype(np.uint32)
                yield pa.RecordBatch.from_arrays([
                    pa.array(part[edges[:-1]]), pa.array([int(counts[a:b].sum()) for a, b in zip(edges, edges[1:])], pa.int64()),
                    pa.array([keys[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary()),
                    pa.array([counts[a:b].tobytes() for a, b in zip(edges, edges[1:])], pa.binary())],
                    ["part", "size", "keys", "counts"])

    counted = rows.mapInArrow(count, "part long, size long, keys binary, counts binary")
    found = counted.withColumn("mass", F.sum("size").over(Window.partitionBy("part"))).mapInArrow(
        lambda parts: _survivors(parts, part_bits, threshold), "part long, marks binary").collect()
    shared.destroy()
    marks = marks.copy()
    width = len(marks) >> part_bits
    for row in found:
        marks[row.part * width:(row.part + 1) * width] |= np.frombuffer(row.marks, np.uint8)
    return marks


def frequent_phrases(docs: DataFrame, threshold: int = THRESHOLD, text: str = "text", lang: str = "lang") -> DataFrame:
    """``(lang, phrase, times, words)``: exact counts of phrases of one to five words with ``threshold`` occurrences or more.

    The row with an empty phrase holds the number of all words of its
    language.  Upper and lower case (A to Z) count as equal; a phrase does not
    cross punctuation or line ends.  A null language is ``und``; null and
    empty texts have no words.  Repeated rows count each.
    """
    ship_library(docs.sparkSession)
    rows = docs.select(F.coalesce(F.col(lang), F.lit("und")).alias("_lang"), F.col(text).alias("_text"))
    size = rows.agg(F.sum(F.octet_length("_text"))).first()[0] or 0
    part_bits = max(LEAST_PARTS, size // PART_BYTES).bit_length() - 1
    marks, known = np.zeros(1 << MARK_BITS - 3, np.uint8), 0
    for sizes in LEVELS:
        marks = _search(rows, marks, sizes, known, threshold, part_bits)
        known = max(sizes)
    shared = docs.sparkSession.sparkContext.broadcast(marks)

    def count(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        held: list[pa.Table] = []
        for batch in batches:
            for piece in slices_by_bytes(batch, "_text", SLICE_BYTES):
                held += _slice_counts(piece, shared.value, part_bits)
                if sum(map(len, held)) > HELD_ROWS:
                    held = [_added(held, ["lang", "part", "phrase"])]
                    if len(held[0]) > HELD_ROWS // 2:
                        yield _packed(held.pop())
        if held:
            yield _packed(_added(held, ["lang", "part", "phrase"]))

    packed = rows.mapInArrow(count, "lang string, part int, phrases array<string>, times array<long>")
    return packed.repartition("lang", "part").sortWithinPartitions("lang", "part").mapInArrow(
        lambda parts: _exact(parts, threshold), "lang string, phrase string, times long").withColumn(
        "words", F.when(F.col("phrase") == "", 0).otherwise(F.size(F.split("phrase", " "))))


def _slice_counts(piece: pa.RecordBatch, marks: np.ndarray, part_bits: int) -> Iterator[pa.Table]:
    """``(lang, part, phrase, times)`` of the marked phrases in some texts, and of all their words under an empty phrase."""
    words = read_words(piece.column("_text"))
    langs = piece.column("_lang").dictionary_encode()
    group = langs.indices.to_numpy(zero_copy_only=False)
    hashes = phrase_hashes(words, _group_seeds(piece.column("_lang")), MOST_WORDS)

    def table(of: np.ndarray, part: np.ndarray, phrases: pa.Array, times: np.ndarray) -> pa.Table:
        return pa.table([langs.dictionary.take(pa.array(of)), pa.array(part, pa.int32()), phrases, pa.array(times, pa.int64())],
                        ["lang", "part", "phrase", "times"])

    totals = np.bincount(group[words.text], minlength=len(langs.dictionary))
    yield table(np.arange(len(totals)), np.zeros(len(totals)), pa.array([""] * len(totals), pa.string()), totals)
    for size in range(1, MOST_WORDS + 1):
        place, phrases, times = counted_phrases(words, group, _possible(words, hashes, size, marks, size), size)
        yield table(group[words.text[place]], hashes[size - 1][place] >> np.uint64(64 - part_bits), phrases, times)


def _added(tables: list[pa.Table], keys: list[str]) -> pa.Table:
    return pa.concat_tables(tables).group_by(keys).aggregate([("times", "sum")]).rename_columns([*keys, "times"])


def _packed(counts: pa.Table) -> pa.RecordBatch:
    """One row for each language and part with all its phrases and their counts."""
    counts = counts.sort_by([("lang", "ascending"), ("part", "ascending")]).combine_chunks()
    lang, part, phrases, times = (column.combine_chunks() for column in counts.columns)
    code = lang.dictionary_encode().indices.to_numpy(zero_copy_only=False).astype(np.int64) << 32 | part.to_numpy()
    edges = np.append(np.flatnonzero(np.append(True, code[1:] != code[:-1])[:len(code)]), len(code))
    first, ends = pa.array(edges[:-1]), pa.array(edges, pa.int32())
    return pa.RecordBatch.from_arrays([
        lang.take(first), part.take(first), pa.ListArray.from_arrays(ends, phrases), pa.ListArray.from_arrays(ends, times)],
        ["lang", "part", "phrases", "times"])


def _exact(parts: Iterator[pa.RecordBatch], threshold: int) -> Iterator[pa.RecordBatch]:
    """Sums of the counts of each language and part, whose rows follow each other; rare phrases are left out."""
    def frequent() -> pa.RecordBatch:
        found = _added(held, ["phrase"])
        found = found.filter(pc.or_(pc.greater_equal(found["times"], threshold), pc.equal(found["phrase"], "")))
        return pa.RecordBatch.from_arrays([pa.array([key[0]] * len(found), pa.string()), *(
            column.combine_chunks() for column in found.columns)], ["lang", "phrase", "times"])

    key, held = None, []
    for batch in parts:
        for row in range(batch.num_rows):
            now = batch.column("lang")[row].as_py(), batch.column("part")[row].as_py()
            if now != key:
                if held:
                    yield frequent()
                key, held = now, []
            held.append(pa.table([batch.column(c)[row].values for c in ("phrases", "times")], ["phrase", "times"]))
            if sum(map(len, held)) > max(HELD_ROWS, 2 * len(held[0])):
                held = [_added(held, ["phrase"])]
    if held:
        yield frequent()


def _share(a: Column, n: Column, first: Column, rest: Column) -> Column:
    """``floor(1000 * a * n / (first * rest))`` in exact decimals."""
    wide = lambda number: number.cast("decimal(19,0)")
    above, below = wide(a) * wide(n) * F.lit(1000).cast("decimal(4,0)"), wide(first) * wide(rest)
    return ((above - above % below) / below).cast("long")


def _words(count: Column) -> Column:
    """The first ``count`` words of a phrase, or the last ones if it is negative."""
    return F.call_function("substring_index", F.col("phrase"), F.lit(" "), count.cast("int"))


def collocations(counts: DataFrame, most: int = 2000) -> DataFrame:
    """The ``most`` best phrases of each language by association: ``(lang, rank, phrase, a, l, r, n, score)``.

    Every cut of a phrase into two parts compares its count ``a`` with what
    the parts' counts ``l`` and ``r`` would give by chance; the weakest cut
    counts.  A phrase that always occurs inside the same longer one is left
    out.  ``counts`` comes from ``frequent_phrases``.
    """
    counts = kept(counts)
    single = counts.where("words > 0").select("lang", "phrase", "times")
    total = counts.where("words = 0").select("lang", F.col("times").alias("n"))
    phrases = counts.where("words > 1").select("lang", "phrase", "words", F.col("times").alias("a"))
    longer = phrases.where("words > 2").select("lang", "a", F.explode(F.array(
        _words(F.col("words") - 1), _words(1 - F.col("words")))).alias("phrase"))
    free = phrases.join(longer.distinct(), ["lang", "phrase", "a"], "left_anti")
    cuts = free.select("*", F.explode(F.sequence(F.lit(1), F.col("words") - 1)).alias("k")).select(
        "lang", "phrase", "a", "k", _words(F.col("k")).alias("first"), _words(F.col("k") - F.col("words")).alias("rest"))
    side = lambda part, name: single.select("lang", F.col("phrase").alias(part), F.col("times").alias(name))
    weakest = cuts.join(side("first", "l"), ["lang", "first"]).join(side("rest", "r"), ["lang", "rest"]).join(total, "lang").groupBy(
        "lang", "phrase", "a", "n").agg(F.min(F.struct(
            _share(F.col("a"), F.col("n"), F.col("l"), F.col("r")).alias("score"), "k", "l", "r")).alias("cut"))
    scored = weakest.select("lang", "phrase", "a", "cut.l", "cut.r", "n", "cut.score")
    order = Window.partitionBy("lang").orderBy(F.desc("score"), F.desc("a"), "phrase")
    return scored.withColumn("rank", F.row_number().over(order)).where(F.col("rank") <= most).select(
        "lang", F.col("rank").cast("long").alias("rank"), "phrase", "a", "l", "r", "n", "score")


def document_collocations(spark: SparkSession, folder: str) -> DataFrame:
    """The 2,000 strongest collocations of each language in the documents."""
    return collocations(frequent_phrases(spark.read.parquet(f"{folder}/documents.parquet")))
