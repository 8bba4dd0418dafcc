"""Passages with edits against a plain Smith-Waterman table, on made-up word lists."""

from __future__ import annotations

import random

import numpy as np
import pyarrow as pa
import pytest

from civicrank.llm import decontaminate
from civicrank.llm.decontaminate import Items, MatchRule


def best_score(item, words, penalty) -> float:
    table = np.zeros((len(item) + 1, len(words) + 1))
    for i, wanted in enumerate(item, 1):
        for j, word in enumerate(words, 1):
            table[i, j] = max(0, table[i - 1, j - 1] + (1 if word == wanted else -penalty),
                              table[i - 1, j] - penalty, table[i, j - 1] - penalty)
    return float(table.max())


def edited(draw, words, changes):
    words = list(words)
    for at in draw.sample(range(len(words)), changes):
        words[at] = draw.choice([None, "changed"])
    return [word for word in words if word]


def rarest(items: Items, texts: pa.Array, rule: MatchRule) -> Items:
    grams, times = np.unique(decontaminate._seeded(texts, items, rule)[2][1], return_counts=True)
    items.keep_rarest(dict(zip(grams.tolist(), times.tolist())), rule)
    return items


def test_alignment_scores_match_the_whole_table():
    draw = random.Random(1)
    for _ in range(300):
        item, words = ([draw.randrange(4) for _ in range(draw.randrange(1, 12))] for _ in range(2))
        penalty = draw.choice([0.25, 0.5, 1.0])
        score, first, last = decontaminate.align(np.array(item), np.array(words), penalty)
        assert score == pytest.approx(best_score(item, words, penalty))
        if score:
            assert best_score(item, words[first:last + 1], penalty) == pytest.approx(score)


@pytest.mark.parametrize("seed, chunk", [(3, 4 << 20), (3, 50), (6, 4 << 20)])
def test_rare_seeds_find_all_that_alignment_with_every_item_finds(monkeypatch, seed, chunk):
    monkeypatch.setattr(decontaminate, "CHUNK", chunk)
    draw = random.Random(2)
    rule = MatchRule(seed=seed, similarity=0.6 if seed == 3 else 0.8)
    # A few words make up most of the text, so that many n-grams are common.
    words = lambda count: [f"w{int(draw.paretovariate(0.7))}"[:6] for _ in range(count)]
    items = [words(draw.randrange(12, 50)) for _ in range(25)]
    most = lambda item: int((1 - rule.similarity) * len(item) / (1 + rule.penalty))
    texts = [words(30) + edited(draw, item, draw.randrange(most(item) + 1)) + words(draw.randrange(30)) for item in items * 2]
    column = pa.array([" ".join(text) for text in texts] + [None, ""])
    block = Items(list(range(len(items) + 2)), [" ".join(item) for item in items] + [None, ""], rule)
    every = len(block.item)
    found = {(text, item) for text, item, *_ in decontaminate.find_passages(column, rarest(block, column, rule), rule)}
    assert len(block.item) < every
    assert found == {(t, i) for t, text in enumerate(texts) for i, item in enumerate(items)
                     if best_score(item, text, rule.penalty) >= rule.similarity * len(item)}
