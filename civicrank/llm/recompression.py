"""A run-length grammar over a sequence, built by recompression, and common extensions read from it.

Two steps alternate: blocks of one repeated symbol become one symbol, then
pairs of neighbours become one, wherever the first belongs to a drawn half of
the symbols and the second to the other.  Whether two neighbours join depends
on these two alone, so equal stretches are cut alike, apart from their edges.
Two places can therefore be compared symbol by symbol on the highest level
that they share, in a number of steps that follows the height of the grammar.
"""

from __future__ import annotations

from dataclasses import dataclass

import numpy as np
import pandas as pd


@dataclass
class Level:
    """One level of the grammar.

    Places between symbols are numbered like the symbol behind them.
    ``below`` gives each place's number on the level below, ``above`` that on
    the next level, or -1 inside a symbol of it.  ``ahead`` and ``behind``
    are the lengths of the block of equal symbols on either side of a place,
    or None where no neighbours are equal.
    """

    symbols: np.ndarray
    below: np.ndarray | None
    above: np.ndarray | None = None
    ahead: np.ndarray | None = None
    behind: np.ndarray | None = None


class Grammar:
    """The levels over ``codes`` (32 bits, from 0 without large gaps), whose first and last element occur nowhere else."""

    def __init__(self, codes: np.ndarray, seed: int = 1):
        draw = np.random.default_rng(seed)
        self.levels = [Level(codes, None)]
        names = int(codes.max()) + 1
        while True:
            level = self.levels[-1]
            symbols = level.symbols
            often = (np.bincount(symbols) > 1)[symbols]
            linked = often[1:] & often[:-1]
            if not linked.any():
                return
            # No match goes beyond a symbol that occurs once, so neighbours of this kind count as one.
            starts = np.append(True, often[1:] | often[:-1])
            equal = symbols[1:] == symbols[:-1]
            if equal.any():
                starts[1:] &= ~equal
                level.ahead, level.behind = _blocks(equal)
                joined = np.flatnonzero(starts & (level.ahead > 1))
                second = level.ahead[joined]
            else:
                half = draw.random(names) < 0.5
                first, last = half[symbols[:-1]], half[symbols[1:]]
                pairs = max((linked & first & ~last, linked & ~first & last), key=np.count_nonzero)
                starts[1:] &= ~pairs
                joined = np.flatnonzero(pairs)
                second = symbols[joined + 1]
            # Symbols that join get a new name, others keep theirs.
            made, _ = pd.factorize(symbols[joined].astype(np.int64) << 32 | second)
            new = symbols.copy()
            new[joined] = names + made
            places = np.append(np.flatnonzero(starts), len(symbols)).astype(np.int32)
            new = new[places[:-1]]
            names = int(new.max()) + 1
            if names > 4 * len(new):
                new = pd.factorize(new)[0].astype(np.int32)
                names = int(new.max()) + 1
            level.above = np.full(len(symbols) + 1, -1, np.int32)
            level.above[places] = np.arange(len(places), dtype=np.int32)
            self.levels.append(Level(new, places))

    def extension(self, x: np.ndarray, y: np.ndarray, forward: bool) -> np.ndarray:
        """How many elements agree from each place ``x`` and its partner ``y`` on, forward or backward."""
        begin, x, y = x, x.copy(), y.copy()
        turn = np.zeros(len(x), np.int16)
        climbing = np.arange(len(x))
        for height, level in enumerate(self.levels[:-1]):
            inside = climbing[(level.above[x[climbing]] < 0) | (level.above[y[climbing]] < 0)]
            _match(level, x, y, inside, forward)
            up, along = level.above[x[climbing]], level.above[y[climbing]]
            free = (up >= 0) & (along >= 0)
            climbing = climbing[free]
            x[climbing], y[climbing] = up[free], along[free]
            turn[climbing] = height + 1
            # Most places differ at once and need not climb to the top.
            climbing = climbing[self._agree(height + 1, x[climbing], y[climbing], forward)]
        for height in range(len(self.levels) - 1, -1, -1):
            here = np.flatnonzero(turn >= height)
            _match(self.levels[height], x, y, here, forward)
            if height:
                x[here], y[here] = self.levels[height].below[x[here]], self.levels[height].below[y[here]]
        return np.abs(x - begin)

    def _agree(self, height: int, x: np.ndarray, y: np.ndarray, forward: bool) -> np.ndarray:
        symbols = self.levels[height].symbols
        return symbols[x] == symbols[y] if forward else symbols[x - 1] == symbols[y - 1]


def _blocks(equal: np.ndarray) -> tuple[np.ndarray, np.ndarray]:
    """Lengths of the blocks of equal symbols after and before each place."""
    edges = np.concatenate(([0], np.flatnonzero(~equal) + 1, [len(equal) + 1])).astype(np.int32)
    sizes = np.diff(edges)
    at = np.arange(len(equal) + 1, dtype=np.int32)
    ahead = np.repeat(edges[1:], sizes) - at
    behind = np.append(np.int32(0), at - np.repeat(edges[:-1], sizes) + 1)
    return ahead, behind


def _match(level: Level, x: np.ndarray, y: np.ndarray, which: np.ndarray, forward: bool) -> None:
    """Move the chosen places past the symbol, or the part of a block, that both have next."""
    to_symbol = 0 if forward else -1
    same = level.symbols[x[which] + to_symbol] == level.symbols[y[which] + to_symbol]
    which = which[same]
    lengths = level.ahead if forward else level.behind
    steps = 1 if lengths is None else np.minimum(lengths[x[which]], lengths[y[which]])
    x[which] += steps if forward else -steps
    y[which] += steps if forward else -steps
