"""Vectorised text helpers for functions that work on Arrow batches."""

from __future__ import annotations

from collections.abc import Iterator

import numpy as np
import pyarrow as pa
import pyarrow.compute as pc


def slices_by_bytes(batch: pa.RecordBatch, column: str, most: int) -> Iterator[pa.RecordBatch]:
    """Cut a batch into runs of rows whose texts hold about ``most`` bytes.

    A single longer text forms a run of its own; null texts count as empty.
    """
    size = pc.fill_null(pc.binary_length(batch.column(column)), 0).to_numpy(zero_copy_only=False)
    if not len(size):
        return
    run = (np.cumsum(size) - 1) // most
    edges = [0, *(np.flatnonzero(np.diff(run)) + 1).tolist(), len(size)]
    for start, end in zip(edges, edges[1:]):
        yield batch.slice(start, end - start)


def split_words(texts: pa.Array) -> tuple[pa.Array, np.ndarray]:
    """All words of the texts, in order, and the number of words of each text.

    Words are runs of characters other than the ASCII white space 0x20 and
    0x09 to 0x0D.  Null texts have none.
    """
    lists = pc.ascii_split_whitespace(pc.fill_null(texts, ""))
    owner = np.repeat(np.arange(len(texts)), pc.list_value_length(lists).to_numpy(zero_copy_only=False))
    words = lists.flatten()
    filled = pc.greater(pc.binary_length(words), 0)
    owner = owner[filled.to_numpy(zero_copy_only=False)]
    return words.filter(filled), np.bincount(owner, minlength=len(texts))
