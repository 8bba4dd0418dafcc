"""Search of training texts for passages of a benchmark, edited copies included.

The rarest word n-grams of each benchmark item are its seeds: a first pass
counts how often the texts hold the items' n-grams, and each item leaves out
its most frequent ones, as far as every edited copy that still matches keeps a
seed.  Where a text contains a seed and enough of the item's words around it,
these are aligned with the item by Smith-Waterman, which tolerates changed,
added and missing words.

The benchmark is the query set: it is taken in blocks of bounded size, each
sent to all tasks and joined there with every text.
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
from civicrank.session import ship_library

BLOCK_WORDS = 500_000
SLICE_BYTES = 8 << 20
#: Words, or places of seeds, that are handled at once.
CHUNK = 4 << 20


@dataclass(frozen=True)
class MatchRule:
    """How passages are found.

    Seeds are n-grams of ``seed`` words.  An alignment earns 1 for an equal
    word and loses ``penalty`` for a changed, added or missing one; it is a
    match from ``similarity`` of the item's words onwards.
    """

    seed: int = 3
    penalty: float = 0.5
    similarity: float = 0.6

    def spare_seeds(self, size: int) -> int:
        """How many of the n-grams of an item of ``size`` words can go so that each match keeps one of the others.

        A match has so many changed or missing words at most that its score
        still suffices, and each of them breaks up to ``seed`` n-grams.
        """
        changed = int((1 - self.similarity) * size / (1 + self.penalty))
        return max(0, size - self.seed - self.seed * changed)

    def most_added(self, size: int, limit: int) -> int:
        """How many words a match of an item of ``size`` words can have besides the item's, at most ``limit``."""
        return min(limit, int((1 - self.similarity) * size / self.penalty) + 1) if self.penalty else limit


class Items:
    """A block of benchmark items, with word numbers and the places of their n-grams."""

    def __init__(self, ids: list, texts: list[str | None], rule: MatchRule):
        words, counts = split_words(pa.array(texts, pa.string()))
        lower = pc.utf8_lower(words)
        self.ids = ids
        self.words = pc.unique(lower)
        numbers = pc.index_in(lower, value_set=self.words).to_numpy(zero_copy_only=False).astype(np.int64)
        self.texts = np.split(numbers, np.cumsum(counts)[:-1])
        self.sizes = counts
        self.added = np.array([rule.most_added(size, CHUNK) for size in counts.tolist()], np.int64)
        self.short = {size for size in counts.tolist() if 0 < size < rule.seed}
        grams = [ngrams(item, len(self.words), min(rule.seed, max(len(item), 1))) for item in self.texts]
        self._place(np.concatenate(grams), np.repeat(np.arange(len(ids)), [len(g) for g in grams]),
                    np.concatenate([np.arange(len(g)) for g in grams]))
        self.held = np.zeros(1 << (16 * len(numbers) + 1).bit_length(), bool)
        self.held[self._cells(np.repeat(np.arange(len(ids)), counts), numbers)] = True

    def _place(self, grams: np.ndarray, item: np.ndarray, offset: np.ndarray) -> None:
        order = np.argsort(grams, kind="stable")
        self.item, self.offset = item[order], offset[order]
        self.seeds, self.first = np.unique(grams[order], return_index=True)
        self.first = np.append(self.first, len(grams))

    def _cells(self, item: np.ndarray, word: np.ndarray) -> np.ndarray:
        return (item * 1_000_003 + word * 7_919) & (len(self.held) - 1)

    def may_hold(self, item: np.ndarray, word: np.ndarray) -> np.ndarray:
        """Whether the items contain the words; a few wrong ones may pass."""
        return self.held[self._cells(item, word)] & (word >= 0)

    def keep_rarest(self, found: dict[int, int], rule: MatchRule) -> None:
        """Leave out the n-grams of each item that cause most work, given how often the texts hold each."""
        times = np.array([found.get(gram, 0) for gram in self.seeds.tolist()], np.int64)
        items = np.diff(self.first)
        work = np.repeat(times * items, items)
        order = np.lexsort((self.offset, -work, self.item))
        starts = np.searchsorted(self.item[order], np.arange(len(self.ids)))
        place = np.arange(len(order)) - starts[self.item[order]]
        spare = np.array([rule.spare_seeds(size) for size in self.sizes.tolist()], np.int64)
        rest = order[place >= spare[self.item[order]]]
        self._place(np.repeat(self.seeds, items)[rest], self.item[rest], self.offset[rest])


def ngrams(numbers: np.ndarray, base: int, size: int) -> np.ndarray:
    """One number for each run of ``size`` words; -1 where a word is unknown (-1).

    Where many long runs exceed 63 bits, different ones may share a number.
    """
    if len(numbers) < size:
        return np.zeros(0, np.int64)
    parts = np.lib.stride_tricks.sliding_window_view(numbers, size)
    value = np.zeros(len(parts), np.int64)
    for column in range(size):
        value = value * (base + 1) + parts[:, column] + 1
    return np.where((parts < 0).any(axis=1), -1, value & np.iinfo(np.int64).max)


def _seeded(texts: pa.Array, items: Items, rule: MatchRule) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Word numbers of all texts, the first word of each text, and the word positions of seeds."""
    words, counts = split_words(texts)
    numbers = pc.fill_null(pc.index_in(pc.utf8_lower(words), value_set=items.words), -1)
    numbers = numbers.to_numpy(zero_copy_only=False).astype(np.int64)
    starts = np.insert(np.cumsum(counts), 0, 0)
    hits = []
    for size in {rule.seed, *items.short}:
        grams = ngrams(numbers, len(items.words), size)
        at = np.flatnonzero(grams >= 0)
        at = at[np.isin(grams[at], items.seeds)]
        text = np.searchsorted(starts, at, "right") - 1
        inside = at + size <= starts[text + 1]
        hits.append(np.stack([at[inside], grams[at[inside]]]))
    return numbers, starts, np.concatenate(hits, axis=1)


def align(item: np.ndarray, words: np.ndarray, penalty: float) -> tuple[float, int, int]:
    """Best local alignment: its score and its first and last word in ``words``.

    Each row of the Smith-Waterman table is computed at once; gaps along the
    row follow from a running maximum.
    """
    n = len(words)
    slope = penalty * np.arange(n + 1)
    score, start = np.zeros(n + 1), np.arange(n + 1)
    best = (0.0, 0, 0)
    for word in item:
        diagonal = score[:-1] + np.where(words == word, 1.0, -penalty)
        above = score - penalty
        fresh = np.zeros(n + 1)
        fresh_start = np.arange(n + 1)
        better = above > fresh
        fresh[better], fresh_start[better] = above[better], start[better]
        better = np.insert(diagonal > fresh[1:], 0, False)
        fresh[better], fresh_start[better] = diagonal[better[1:]], start[:-1][better[1:]]
        lifted = fresh + slope
        source = np.maximum.accumulate(np.where(lifted >= np.maximum.accumulate(lifted), np.arange(n + 1), 0))
        score, start = lifted[source] - slope, fresh_start[source]
        end = int(score.argmax())
        if score[end] > best[0]:
            best = (float(score[end]), int(start[end]), end - 1)
    return best


def _stretches(numbers: np.ndarray, starts: np.ndarray, hits: np.ndarray, items: Items, rule: MatchRule) -> np.ndarray:
    """Rows ``item, low, high``: stretches of words around seeds that hold enough words of the item for a match."""
    seed = np.searchsorted(items.seeds, hits[1])
    count = items.first[seed + 1] - items.first[seed]
    found = [np.zeros((3, 0), np.int64)]
    for part in _chunks(count):
        entry = _ranges(items.first[seed[part]], count[part])
        at = np.repeat(hits[0][part], count[part])
        text = np.searchsorted(starts, at, "right") - 1
        item = items.item[entry]
        begin = at - items.offset[entry]
        low = np.maximum(starts[text], begin - items.added[item])
        high = np.minimum(starts[text + 1], begin + items.sizes[item] + items.added[item])
        width = len(numbers) + items.sizes.max()
        _, once = np.unique((item * len(starts) + text) * width + begin + items.sizes.max(), return_index=True)
        rows = np.stack([item, low, high])[:, once]
        for some in _chunks(rows[2] - rows[1]):
            item, low, high = rows[:, some]
            size = high - low
            held = items.may_hold(np.repeat(item, size), numbers[_ranges(low, size)])
            enough = np.add.reduceat(held, np.cumsum(size) - size, dtype=np.int64) >= rule.similarity * items.sizes[item]
            found.append(rows[:, some][:, enough])
    item, low, high = np.concatenate(found, axis=1)
    if not len(item):
        return np.zeros((3, 0), np.int64)
    text = np.searchsorted(starts, low, "right") - 1
    order = np.lexsort((low, item, text))
    item, low, high, text = item[order], low[order], high[order], text[order]
    group = np.cumsum(np.append(True, (item[1:] != item[:-1]) | (text[1:] != text[:-1]))) * (len(numbers) + 1)
    reach = np.maximum.accumulate(group + high)
    new = np.flatnonzero(np.append(True, (group + low)[1:] > reach[:-1]))
    return np.stack([item[new], low[new], np.maximum.reduceat(high, new)])


def _chunks(sizes: np.ndarray) -> Iterator[slice]:
    """Slices of rows whose sizes sum to about ``CHUNK``."""
    chunk = np.cumsum(sizes) // CHUNK
    edges = [0, *(np.flatnonzero(np.diff(chunk)) + 1).tolist(), len(sizes)]
    return (slice(start, end) for start, end in zip(edges, edges[1:]) if start < end)


def _ranges(start: np.ndarray, size: np.ndarray) -> np.ndarray:
    """The numbers ``start, start + 1, ...`` of each row, ``size`` of them, one row after the other."""
    return np.repeat(start - np.cumsum(size) + size, size) + np.arange(size.sum())


def find_passages(texts: pa.Array, items: Items, rule: MatchRule) -> list[tuple[int, int, float, int, int]]:
    """``(text, item, similarity, first word, last word)`` for every passage found."""
    numbers, starts, hits = _seeded(texts, items, rule)
    found = []
    for item, *stretch in _stretches(numbers, starts, hits, items, rule).T.tolist():
        wanted = items.texts[item]
        text = int(np.searchsorted(starts, stretch[0], "right")) - 1
        parts = [stretch]
        while parts:
            low, high = parts.pop()
            if not _holds_enough(numbers[low:high], wanted, rule):
                continue
            score, first, last = align(wanted, numbers[low:high], rule.penalty)
            if score >= rule.similarity * len(wanted):
                at = low - int(starts[text])
                found.append((text, item, score / len(wanted), at + first, at + last))
                parts += [[low, low + first], [low + last + 1, high]]
    return found


def _holds_enough(words: np.ndarray, item: np.ndarray, rule: MatchRule) -> bool:
    """Whether so many of the item's words are among ``words`` that these can hold a match."""
    return np.isin(item, words).sum() >= rule.similarity * len(item)


def _blocks(benchmark: DataFrame, item_key: str, item_text: str, rule: MatchRule) -> Iterator[Items]:
    """The benchmark in blocks of at most about ``BLOCK_WORDS`` words, or one longer item."""
    ids, texts, size = [], [], 0
    rows = benchmark.select(item_key, item_text).distinct().orderBy(item_key, item_text)
    for key, text in rows.toLocalIterator():
        words = len((text or "").split())
        if ids and size + words > BLOCK_WORDS:
            yield Items(ids, texts, rule)
            ids, texts, size = [], [], 0
        ids.append(key)
        texts.append(text)
        size += words
    if ids:
        yield Items(ids, texts, rule)


def _seeded_blocks(texts: DataFrame, benchmark: DataFrame, item_key: str, item_text: str, rule: MatchRule) -> Iterator[Items]:
    """The benchmark in blocks that keep the rarest n-grams of their items; ``texts`` has the column ``_text`` only.

    What reaches the driver are counts of the block's own n-grams.
    """
    for block in _blocks(benchmark, item_key, item_text, rule):
        shared = texts.sparkSession.sparkContext.broadcast(block)

        def count(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            times = np.zeros(len(shared.value.seeds), np.int64)
            for batch in batches:
                for part in slices_by_bytes(batch, "_text", SLICE_BYTES):
                    grams = _seeded(part.column(0), shared.value, rule)[2][1]
                    times += np.bincount(np.searchsorted(shared.value.seeds, grams), minlength=len(times))
            held = np.flatnonzero(times)
            yield pa.RecordBatch.from_arrays([pa.array(shared.value.seeds[held]), pa.array(times[held])], ["gram", "times"])

        counts = texts.mapInArrow(count, "gram long, times long").groupBy("gram").agg(F.sum("times").alias("times")).toArrow()
        block.keep_rarest(dict(zip(*(counts.column(c).to_pylist() for c in ("gram", "times")))), rule)
        yield block


def contaminated_passages(docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule(), text: str = "text",
                          key: str = "doc_id", item_text: str = "text", item_key: str = "item_id") -> DataFrame:
    """One row for each passage of ``docs`` that copies a benchmark item.

    ``(doc_id, item_id, similarity, first_word, last_word)``, with words
    numbered from 0.  Upper and lower case count as equal.  Null and empty
    texts and items match nothing; items given twice count once; repeated
    documents are reported each.  Empty tables give an empty result.
    """
    spark = docs.sparkSession
    ship_library(spark)
    rows = docs.select(F.col(key).alias("_key"), F.col(text).alias("_text"))
    kind = rows.schema[0].dataType
    item_kind = benchmark.schema[item_key].dataType
    schema = (f"`{key}` {kind.simpleString()}, `{item_key}` {item_kind.simpleString()}, "
              "similarity double, first_word long, last_word long")
    out = spark.createDataFrame([], schema)
    for block in _seeded_blocks(rows.select("_text"), benchmark, item_key, item_text, rule):
        shared = spark.sparkContext.broadcast(block)

        def search(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            items = shared.value
            for batch in batches:
                for part in slices_by_bytes(batch, "_text", SLICE_BYTES):
                    found = find_passages(part.column(1), items, rule)
                    if found:
                        at, item, *rest = zip(*found)
                        ids = pa.array([items.ids[i] for i in item], pa.from_numpy_dtype(np.int64)
                                       if item_kind.simpleString() == "bigint" else None)
                        yield pa.RecordBatch.from_arrays(
                            [part.column(0).take(pa.array(at)), ids, *map(pa.array, rest)],
                            [key, item_key, "similarity", "first_word", "last_word"])

        out = out.unionByName(rows.mapInArrow(search, schema))
    return out


def drop_contaminated(docs: DataFrame, benchmark: DataFrame, rule: MatchRule = MatchRule(), text: str = "text",
                      item_key: str = "item_id", item_text: str = "text") -> DataFrame:
    """The rows of ``docs`` without a benchmark passage, with all their columns.

    Each row is judged by its own text, so keys may be null or repeat.
    """
    spark = docs.sparkSession
    ship_library(spark)
    for block in _seeded_blocks(docs.select(F.col(text).alias("_text")), benchmark, item_key, item_text, rule):
        shared = spark.sparkContext.broadcast(block)

        def keep(batches: Iterator[pa.RecordBatch], shared=shared) -> Iterator[pa.RecordBatch]:
            for batch in batches:
                for part in slices_by_bytes(batch, text, SLICE_BYTES):
                    clean = np.ones(part.num_rows, bool)
                    clean[[row for row, *_ in find_passages(part.column(text), shared.value, rule)]] = False
                    yield part.filter(pa.array(clean))

        docs = docs.mapInArrow(keep, docs.schema)
    return docs


def documents_with_benchmark_passages(spark: SparkSession, folder: str) -> DataFrame:
    """Every passage in the documents that copies a benchmark item."""
    return contaminated_passages(spark.read.parquet(f"{folder}/documents.parquet"),
                                 spark.read.parquet(f"{folder}/benchmark.parquet"))
