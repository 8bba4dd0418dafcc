"""Hidden Markov models over integer symbols, trained and evaluated on many sequences at once.

Sequences are grouped by length and advanced together, one position at a
time, with scaled forward and backward variables.  Long groups are handled
in stretches of bounded size: the forward variables at the start of each
stretch are kept, the others are computed again on the way back.
"""

from __future__ import annotations

from collections.abc import Iterator
from dataclasses import dataclass

import numpy as np

#: Positions times sequences that are held in memory at once.
CELLS = 1 << 19
TOGETHER = 512


@dataclass
class Model:
    """``start[k]``, ``moves[k, l]`` and ``emits[k, symbol]`` are probabilities."""

    start: np.ndarray
    moves: np.ndarray
    emits: np.ndarray


def first_model(totals: np.ndarray, states: int, seed: int = 1) -> Model:
    """A model whose states are lasting and differ at random around the given symbol frequencies."""
    random = np.random.default_rng(seed)
    emits = (totals + 0.5) * random.gamma(1.0, 1.0, (states, len(totals)))
    moves = np.full((states, states), 0.1 / max(states - 1, 1))
    np.fill_diagonal(moves, 0.9 if states > 1 else 1.0)
    return Model(np.full(states, 1 / states), moves, emits / emits.sum(axis=1, keepdims=True))


def _groups(lengths: np.ndarray) -> Iterator[np.ndarray]:
    """Numbers of sequences of similar length, longest first."""
    order = np.argsort(-lengths, kind="stable")
    order = order[lengths[order] > 0]
    for at in range(0, len(order), TOGETHER):
        yield order[at:at + TOGETHER]


def _stretches(codes: np.ndarray, starts: np.ndarray, lengths: np.ndarray) -> Iterator[tuple[np.ndarray, np.ndarray]]:
    """Functions of time: symbols ``[position, sequence]`` and the number of sequences that reach each position."""
    step = max(1, CELLS // len(lengths))
    for low in range(0, int(lengths[0]), step):
        times = np.arange(low, min(low + step, int(lengths[0])))
        alive = np.searchsorted(-lengths, -times, "left")
        width = int(alive[0])
        places = np.minimum(starts[:width] + times[:, None], len(codes) - 1)
        yield codes[places], alive


def _forward(model: Model, symbols: np.ndarray, alive: np.ndarray, before: np.ndarray | None):
    """Scaled forward variables ``[state, position, sequence]`` and scales of one stretch.

    ``before`` are the last variables of the previous stretch.
    """
    forward = np.take(model.emits, symbols, axis=1, mode="clip")
    scales = np.ones(symbols.shape, forward.dtype)
    onward = np.ascontiguousarray(model.moves.T)
    for t, n in enumerate(alive.tolist()):
        now = forward[:, t, :n]
        now *= model.start[:, None] if before is None else onward @ before[:, :n]
        scale = np.add.reduce(now, axis=0, out=scales[t, :n])
        now /= scale
        before = now
    return forward, scales


def log10_likelihoods(model: Model, codes: np.ndarray, lengths: np.ndarray) -> np.ndarray:
    """The exact log10 probability of every sequence; ``codes`` holds them one after the other."""
    starts = np.cumsum(lengths) - lengths
    out = np.zeros(len(lengths))
    for group in _groups(lengths):
        before = None
        for symbols, alive in _stretches(codes, starts[group], lengths[group]):
            forward, scales = _forward(model, symbols, alive, before)
            before = forward[:, -1, :alive[-1]].copy()
            out[group[:scales.shape[1]]] += np.log10(scales, dtype=np.float64).sum(axis=0)
    return out


def expected_counts(model: Model, codes: np.ndarray, lengths: np.ndarray) -> tuple[np.ndarray, np.ndarray, np.ndarray]:
    """Baum-Welch counts of starts, moves and emissions over all sequences."""
    starts = np.cumsum(lengths) - lengths
    states = len(model.start)
    first, moves, emits = np.zeros(states), np.zeros((states, states)), np.zeros(model.emits.shape)
    for group in _groups(lengths):
        before, kept = None, []
        for symbols, alive in _stretches(codes, starts[group], lengths[group]):
            kept.append((symbols, alive, before))
            result = _forward(model, symbols, alive, before)
            before = result[0][:, -1, :alive[-1]].copy()
        after = None
        for number in range(len(kept) - 1, -1, -1):
            symbols, alive, before = kept[number]
            forward, scales = result if number == len(kept) - 1 else _forward(model, symbols, alive, before)
            weighted = np.take(model.emits, symbols, axis=1, mode="clip")
            weighted /= scales
            future = np.ones_like(forward)
            width = 0 if after is None else after.shape[1]
            for t in range(len(alive) - 1, -1, -1):
                if width:
                    np.matmul(model.moves, after, out=future[:, t, :width])
                width = int(alive[t])
                after = weighted[:, t, :width]
                after *= future[:, t, :width]
                weighted[:, t, width:] = 0
            future *= forward
            future *= np.arange(symbols.shape[1]) < alive[:, None]
            flat = symbols.reshape(-1)
            for state in range(states):
                emits[state] += np.bincount(flat, future[state].reshape(-1), emits.shape[1])
            moves += forward[:, :-1].reshape(states, -1) @ weighted[:, 1:].reshape(states, -1).T
            if before is None:
                first += future[:, 0].sum(axis=1)
            else:
                moves += before[:, :after.shape[1]] @ after.T
    return first, moves * model.moves, emits


def improved(first: np.ndarray, moves: np.ndarray, emits: np.ndarray, prior: np.ndarray) -> Model:
    """The model that fits the counts, with ``prior`` (symbol shares) added to each state's emissions as 1 count."""
    emits = emits + prior
    moves = moves + 0.01
    first = first + 0.01
    return Model(first / first.sum(), moves / moves.sum(axis=1, keepdims=True), emits / emits.sum(axis=1, keepdims=True))
