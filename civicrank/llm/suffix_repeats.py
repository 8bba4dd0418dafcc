"""Longest repeats inside texts, from a suffix array with common-prefix lengths.

Texts are given as integer codes of their words.  Many texts are handled in
one pass: the text number is part of the first sort key, so no repeat
reaches from one text into another.
"""

from __future__ import annotations

import numpy as np


def longest_repeats(codes: np.ndarray, owner: np.ndarray) -> np.ndarray:
    """For each position, the length of the longest run of codes starting there that occurs elsewhere in its text.

    The suffix array is built by prefix doubling; positions whose prefix is
    already unique drop out of later rounds.  The ranks of every round are
    kept, and the common prefix of neighbouring suffixes is read from them
    in descending powers of two.
    """
    n = len(codes)
    if n == 0:
        return np.zeros(0, np.int64)
    key = owner.astype(np.int64) * (int(codes.max()) + 1) + codes
    order = np.argsort(key, kind="stable")
    rank = _group_starts(key[order], np.arange(n))[np.argsort(order, kind="stable")]
    same_text = np.append(owner[1:] == owner[:-1], False)
    last = np.flatnonzero(~same_text)
    end = np.repeat(last + 1, np.diff(np.concatenate(([-1], last))))
    levels = [rank]
    active = _repeated(rank, np.arange(n))
    step = 1
    while len(active):
        after = active + step
        inside = after < end[active]
        second = np.where(inside, rank[np.minimum(after, n - 1)] + 1, 0)
        order = np.lexsort((second, rank[active]))
        active, second = active[order], second[order]
        first = rank[active]
        place = first + np.arange(len(active)) - np.searchsorted(first, first)
        rank = rank.copy()
        rank[active] = _group_starts(first * (n + 1) + second, place)
        levels.append(rank)
        active = _repeated(rank, active)
        step *= 2
    suffixes = np.empty(n, np.int64)
    suffixes[rank] = np.arange(n)
    shared = _common_prefixes(levels, suffixes)
    longest = np.empty(n, np.int64)
    longest[suffixes] = np.maximum(np.append(shared, 0), np.insert(shared, 0, 0))
    return longest


def covered(lengths: np.ndarray, least: int) -> np.ndarray:
    """Positions inside the union of all repeats of at least ``least`` codes."""
    starts = np.flatnonzero(lengths >= least)
    change = np.zeros(len(lengths) + 1, np.int64)
    np.add.at(change, starts, 1)
    np.subtract.at(change, starts + lengths[starts], 1)
    return np.cumsum(change[:-1]) > 0


def _group_starts(keys: np.ndarray, places: np.ndarray) -> np.ndarray:
    """For sorted keys, the place of the first element of each key's group."""
    new = np.append(True, keys[1:] != keys[:-1])
    return places[new][np.cumsum(new) - 1]


def _repeated(rank: np.ndarray, positions: np.ndarray) -> np.ndarray:
    """Those of the positions that share their rank with another one."""
    return positions[np.bincount(rank[positions], minlength=1)[rank[positions]] > 1]


def _common_prefixes(levels: list[np.ndarray], suffixes: np.ndarray) -> np.ndarray:
    """Common prefix length of each suffix and the next one in sorted order."""
    n = len(suffixes)
    shared = np.zeros(n - 1, np.int64)
    pairs = np.flatnonzero(levels[0][suffixes[:-1]] == levels[0][suffixes[1:]])
    a, b = suffixes[pairs], suffixes[pairs + 1]
    found = np.zeros(len(pairs), np.int64)
    for level in range(len(levels) - 1, -1, -1):
        x, y = a + found, b + found
        equal = (np.maximum(x, y) < n) & (levels[level][np.minimum(x, n - 1)] == levels[level][np.minimum(y, n - 1)])
        found += equal.astype(np.int64) << level
    shared[pairs] = found
    return shared
