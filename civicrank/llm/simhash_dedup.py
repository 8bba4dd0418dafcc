"""Near-duplicate classes from SimHash fingerprints, without missing a pair.

Fingerprints that differ in at most ``radius`` bits are linked and links form
classes.  Candidates come from covering locality-sensitive hashing: a family
of bit masks built so that any ``radius`` bits are left out together by at
least one mask.  Two fingerprints within the radius therefore agree under
that mask and share its bucket.
"""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc
import xxhash
from pyspark.sql import DataFrame, SparkSession
from pyspark.sql import functions as F

from civicrank.llm.arrow_text import slices_by_bytes
from civicrank.llm.graph import components
from civicrank.llm.storage import kept, numbered
from civicrank.session import ship_library

BITS = 64
SEED = 42
#: Buckets with more fingerprints are divided by further masks.
BUCKET_LIMIT = 256


def fingerprint(text: bytes, shingle: int) -> int:
    """SimHash of a UTF-8 text as a signed 64-bit number: the majority of each bit over the XXH64 of all shingles."""
    words = text.lower().split()
    if not words:
        return 0
    size = min(shingle, len(words))
    joined = b" ".join(words)
    ends = np.cumsum(np.fromiter(map(len, words), np.int64, len(words)) + 1) - 1
    starts = np.insert(ends[:-1] + 1, 0, 0)[:len(words) - size + 1].tolist()
    digest = xxhash.xxh64_intdigest
    votes = np.zeros(BITS, np.int64)
    ends = ends[size - 1:].tolist()
    for at in range(0, len(starts), 1 << 16):
        part = slice(at, at + (1 << 16))
        hashes = np.array([digest(joined[s:e], SEED) for s, e in zip(starts[part], ends[part])], np.uint64)
        bits = np.unpackbits(hashes.view(np.uint8).reshape(-1, 8), axis=1, bitorder="little")
        votes += bits.sum(axis=0, dtype=np.int32)
    majority = np.packbits(2 * votes > len(starts), bitorder="little")
    return int(majority.view(np.int64)[0])


def fingerprints(docs: DataFrame, shingle: int, text: str = "text", key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint)`` of every document; a text without words has fingerprint 0."""
    ship_library(docs.sparkSession)
    rows = docs.select(F.col(key), F.col(text).alias("_text"))

    def sign(batches: Iterator[pa.RecordBatch]) -> Iterator[pa.RecordBatch]:
        for batch in batches:
            for part in slices_by_bytes(batch, "_text", 4 << 20):
                texts = pc.cast(pc.fill_null(part.column(1), ""), pa.binary()).to_pylist()
                signs = pa.array([fingerprint(t, shingle) for t in texts], pa.int64())
                yield pa.RecordBatch.from_arrays([part.column(0), signs], [key, "fingerprint"])

    return rows.mapInArrow(sign, f"`{key}` {rows.schema[0].dataType.simpleString()}, fingerprint long")


def covering_masks(bits: list[int], radius: int) -> list[int]:
    """Masks over the given bit positions such that any ``radius`` of them are outside some mask.

    Each position gets a non-zero vector of ``radius + 1`` bits, and a mask
    keeps the positions whose vector has an odd product with the mask's own
    non-zero vector.  Fewer vectors than dimensions always have a common
    vector with even products, which is the mask that leaves them out.
    """
    vectors = (1 << radius + 1) - 1
    return [sum(1 << bit for i, bit in enumerate(bits) if ((i % vectors + 1) & mask).bit_count() % 2)
            for mask in range(1, vectors + 1)]


def _signed(mask: int) -> int:
    return mask - (1 << BITS) if mask >> (BITS - 1) else mask


def _masks_within(radius: int, levels: int) -> list[dict[int, list[int]]]:
    """For each level after the first, the masks that divide the buckets of each earlier mask."""
    out, masks = [], covering_masks(list(range(BITS)), radius)
    for _ in range(levels):
        out.append({mask: sorted({mask | more for more in covering_masks(
            [bit for bit in range(BITS) if not mask >> bit & 1], radius)}) for mask in masks})
        masks = sorted({more for parts in out[-1].values() for more in parts})
    return out


def _buckets(rows: DataFrame, masks: F.Column) -> DataFrame:
    """``(mask, bucket, fingerprint)`` for every fingerprint under each of its masks."""
    return rows.select("fingerprint", F.explode(masks).alias("mask")).select(
        "mask", F.col("fingerprint").bitwiseAND(F.col("mask")).alias("bucket"), "fingerprint").distinct()


def _literals(masks: list[int]) -> F.Column:
    return F.array(*(F.lit(_signed(mask)).cast("long") for mask in masks))


def near_links(signs: DataFrame, radius: int) -> DataFrame:
    """Edges ``(a, b)`` that connect all different fingerprints within ``radius`` bits, directly or by a chain of such links.

    A bucket of more than ``BUCKET_LIMIT`` fingerprints is divided by covering
    masks over the bits that are still free, which again separates no pair
    within the radius.  After two divisions so few bits are free that no
    bucket can be large, so every group is bounded and every pair is met.
    """
    ship_library(signs.sparkSession)
    links = None
    rows = _buckets(signs.select("fingerprint").distinct(), _literals(covering_masks(list(range(BITS)), radius)))
    for division in [*_masks_within(radius, 2), None]:
        rows = kept(rows)
        sizes = rows.groupBy("mask", "bucket").agg(F.count("*").alias("size")).where("size > 1")
        full = F.lit(division is not None) & (F.col("size") > BUCKET_LIMIT)
        small = rows.join(sizes.where(~full), ["mask", "bucket"]).groupBy("mask", "bucket").agg(
            F.collect_list("fingerprint").alias("members"))
        found = small.select("members").mapInArrow(lambda batches: _linked(batches, radius), "a long, b long")
        links = found if links is None else links.unionByName(found)
        large = rows.join(sizes.where(full), ["mask", "bucket"])
        if division is None or large.isEmpty():
            break
        finer = F.create_map(*(part for mask, more in division.items()
                               for part in (F.lit(_signed(mask)).cast("long"), _literals(more))))
        rows = _buckets(large, finer[F.col("mask")])
    return links.distinct()


def _linked(batches: Iterator[pa.RecordBatch], radius: int) -> Iterator[pa.RecordBatch]:
    """For each list of fingerprints, a link from every member to the first member of its connected part."""
    for batch in batches:
        members = batch.column(0)
        values = members.flatten().to_numpy(zero_copy_only=False).view(np.uint64)
        edges = np.insert(np.cumsum(pc.list_value_length(members).to_numpy(zero_copy_only=False)), 0, 0).tolist()
        ends: list[tuple[np.ndarray, np.ndarray]] = []
        for start, end in zip(edges, edges[1:]):
            group = values[start:end]
            near = np.bitwise_count(group[:, None] ^ group[None, :]) <= radius
            root = np.arange(len(group))
            while True:
                least = np.where(near, root[None, :], len(group)).min(axis=1)
                if (least == root).all():
                    break
                root = least
            linked = root != np.arange(len(group))
            ends.append((group[linked], group[root[linked]]))
        if ends:
            yield pa.RecordBatch.from_arrays([pa.array(np.concatenate(side).view(np.int64)) for side in zip(*ends)], ["a", "b"])


def near_duplicate_classes(docs: DataFrame, shingle: int = 3, radius: int = 3, text: str = "text",
                           key: str = "doc_id") -> DataFrame:
    """``(key, fingerprint, component_id)``: the near-duplicate class of every document.

    ``component_id`` is the smallest key that can be reached over links,
    the document's own included.  Equal fingerprints are one node, so large
    groups of copies cost no more than one document.  Null texts and texts
    without words have fingerprint 0 and are linked like any other.  Rows
    that repeat a key are answered each on its own.
    """
    signed = kept(fingerprints(docs, shingle, text, key))
    nodes = signed.groupBy("fingerprint").agg(F.min(key).alias("_least"))
    roots = components(near_links(signed, radius)).select(F.col("node").alias("fingerprint"), "root")
    linked = nodes.join(roots, "fingerprint")
    least = linked.groupBy("root").agg(F.min("_least").alias("component_id"))
    classes = linked.join(least, "root").select("fingerprint", "component_id")
    every = kept(nodes.join(classes, "fingerprint", "left").select(
        "fingerprint", F.coalesce("component_id", "_least").alias("component_id")))  # so that the join can split copies
    return signed.join(every, "fingerprint").select(key, "fingerprint", "component_id")


def drop_near_duplicates(docs: DataFrame, shingle: int = 3, radius: int = 3, text: str = "text") -> DataFrame:
    """One row of ``docs`` from every near-duplicate class, with all its columns.

    Rows are told apart by their place in the table, so keys may be null or
    repeat.  All texts without words, null ones included, form one class.
    """
    rows, number = numbered(docs)
    classes = near_duplicate_classes(rows, shingle, radius, text, number)
    extra = classes.where(F.col(number) != F.col("component_id")).select(number)
    return rows.join(extra, number, "left_anti").select(docs.columns)


def document_near_duplicates(spark: SparkSession, folder: str) -> DataFrame:
    """Fingerprint and near-duplicate class of every document: three-word shingles, up to three differing bits."""
    classes = near_duplicate_classes(spark.read.parquet(f"{folder}/documents.parquet"))
    return classes.withColumn("fingerprint", F.lower(F.lpad(F.hex("fingerprint"), 16, "0")))
