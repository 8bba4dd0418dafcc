"""Words of texts that stand next to each other, as numbers, for functions that count phrases."""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd
import pyarrow as pa
import pyarrow.compute as pc
import xxhash

SPACE, BREAK = 1, 2
KIND = np.zeros(256, np.uint8)
KIND[[9, 32]] = SPACE
KIND[list(b".,;:!?\n\v\f\r")] = BREAK
LOWER = np.arange(256, dtype=np.uint8)
LOWER[65:91] += 32
#: Odd numbers that spread sums of word hashes over 64 bits.
STEP, SPREAD = np.uint64(0x9E3779B97F4A7C15), np.uint64(0xD6E8FEB86659FD93)


@dataclass
class Words:
    """Words of some texts in order.

    ``codes`` are numbers into ``vocabulary``, ``text`` the number of the text
    and ``piece`` that of the piece that holds the word.
    """

    codes: np.ndarray
    vocabulary: pa.Array
    text: np.ndarray
    piece: np.ndarray

    def starts(self, size: int) -> np.ndarray:
        """Places where a phrase of ``size`` words begins: its last word lies in the same piece."""
        last = len(self.codes) - size + 1
        return np.flatnonzero(self.piece[:max(last, 0)] == self.piece[size - 1:])


def read_words(texts: pa.Array) -> Words:
    """Words in lower case (A to Z), cut at spaces and tabs; punctuation and line ends also end a piece."""
    texts = pc.fill_null(texts, "").cast(pa.large_binary())
    edges = np.frombuffer(texts.buffers()[1], np.int64)[texts.offset:texts.offset + len(texts) + 1]
    raw = np.frombuffer(texts.buffers()[2] or b"", np.uint8)[edges[0]:edges[-1]]
    kind = KIND[raw]
    inside = kind == 0
    new_text = np.zeros(len(raw) + 1, bool)
    new_text[edges - edges[0]] = True
    begins = np.flatnonzero(inside & np.append(True, ~inside[:-1]) | inside & new_text[:-1])
    pieces = np.cumsum((kind == BREAK) | new_text[:-1], dtype=np.int32)
    letters = np.append(0, np.cumsum(inside, dtype=np.int64))
    offsets = np.append(letters[begins], letters[-1])
    words = pa.LargeBinaryArray.from_buffers(pa.large_binary(), len(begins), [
        None, pa.py_buffer(offsets), pa.py_buffer(LOWER[raw[inside]])]).dictionary_encode()
    text = np.searchsorted(edges - edges[0], begins, side="right") - 1
    return Words(words.indices.to_numpy(zero_copy_only=False), words.dictionary, text, pieces[begins])


def phrase_hashes(words: Words, group: np.ndarray, most: int) -> list[np.ndarray]:
    """For sizes 1 to ``most``, a 64-bit hash of the phrase at each place and its text's number in ``group``."""
    digest = xxhash.xxh64_intdigest
    own = np.array([digest(word) for word in words.vocabulary.to_pylist()], np.uint64)[words.codes]
    state, out = group[words.text], []
    for size in range(most):
        state = (state[:len(own) - size] + own[size:]) * STEP
        out.append(_mixed(state))
    return out


def _mixed(state: np.ndarray) -> np.ndarray:
    state = (state ^ state >> np.uint64(32)) * SPREAD
    return state ^ state >> np.uint64(32)


def counted_phrases(words: Words, group: np.ndarray, starts: np.ndarray, size: int) -> tuple[np.ndarray, pa.Array, np.ndarray]:
    """Different phrases of ``size`` words at ``starts``, each group's apart: a place, the text and how often they occur."""
    names = group[words.text[starts]].astype(np.int64)
    for at in range(size):
        names, _ = pd.factorize(names * (len(words.vocabulary) + 1) + words.codes[starts + at])
    count = np.bincount(names)
    place = np.empty(len(count), np.int64)
    place[names] = starts
    parts = [words.vocabulary.take(pa.array(words.codes[place + at])) for at in range(size)]
    phrases = pc.binary_join_element_wise(*parts, pa.scalar(b" ", pa.large_binary()))
    return place, phrases.cast(pa.large_string()).cast(pa.string()), count
