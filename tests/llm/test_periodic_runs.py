"""Periodic runs against a comparison of all word distances, over small made-up texts."""

from __future__ import annotations

import hashlib
import random

import numpy as np
import pytest

from civicrank.llm.periodic_runs import find_runs, periodic_runs, run_digests
from civicrank.llm.recompression import Grammar


def plain_runs(words: list, least: int) -> list[tuple[int, int, int]]:
    """``(start, length, period)`` by walking over the text once for every distance."""
    found = {}
    for period in range(1, len(words) // 2 + 1):
        start = 0
        while start + period < len(words):
            end = start
            while end + period < len(words) and words[end] == words[end + period]:
                end += 1
            length = end - start + period
            if end > start and length >= max(least, 2 * period):
                found.setdefault((start, length), period)
            start = max(end, start + 1)
    return sorted((start, length, period) for (start, length), period in found.items())


def repetitive(draw: random.Random, most: int) -> list[int]:
    words = [draw.randrange(draw.choice([1, 2, 3, 9])) for _ in range(draw.randrange(most))]
    if words and draw.random() < 0.5:
        start, period = draw.randrange(len(words)), draw.randrange(1, 7)
        for i in range(start + period, len(words)):
            words[i] = words[i - period]
    return words


@pytest.mark.parametrize("least", [2, 5, 12])
def test_runs_equal_those_of_all_distances(least):
    draw = random.Random(least)
    for _ in range(300):
        texts = [repetitive(draw, 50) for _ in range(4)]
        codes = np.array([word for text in texts for word in text], np.int32)
        found = find_runs(codes, np.array([len(text) for text in texts], np.int64), least)
        assert [tuple(row) for row in found.tolist()] == [
            (at, *run) for at, text in enumerate(texts) for run in plain_runs(text, least)]


def test_extensions_equal_a_walk_in_both_directions():
    draw = random.Random(2)
    words = [8, *repetitive(draw, 400), *[1, 2, 3] * 60, *[4] * 50, *[draw.randrange(3) for _ in range(300)], 9]
    grammar = Grammar(np.array(words, np.int32))
    places = np.array([draw.sample(range(1, len(words) - 1), 2) for _ in range(3000)])
    ahead = grammar.extension(places[:, 0], places[:, 1], forward=True)
    behind = grammar.extension(places[:, 0], places[:, 1], forward=False)
    for (x, y), after, before in zip(places.tolist(), ahead, behind):
        n = 0
        while max(x, y) + n < len(words) and words[x + n] == words[y + n]:
            n += 1
        m = 0
        while min(x, y) - m > 0 and words[x - m - 1] == words[y - m - 1]:
            m += 1
        assert (after, before) == (n, m)


def test_documents_with_odd_rows(spark):
    plain = " ".join(f"w{i}" for i in range(40))
    texts = [f"{plain} {'a b c ' * 5}a end", "x " * 12, "x " * 11, plain, "", None, " \t\n", "x " * 12, f"{'q ' * 20000}r"]
    docs = spark.createDataFrame([(i, text, "-", 1) for i, text in enumerate(texts)], "doc_id long, text string, runs string, _text int")
    rows = {row.doc_id: row for row in run_digests(periodic_runs(docs)).collect()}
    sha = lambda text: hashlib.sha256(text.encode()).hexdigest()
    assert rows[0][1:6] == (1, 40, 16, 3, 5333)
    assert rows[0].runs_sha256 == sha("40,16,3\n") and rows[0].collapsed_sha256 == sha(f"{plain} a b c end")
    assert rows[1][1:] == rows[7][1:] == (1, 0, 12, 1, 12000, sha("0,12,1\n"), sha("x"))
    assert rows[2][1:6] == rows[3][1:6] == (0, None, None, None, None)
    assert rows[4][1:] == rows[5][1:] == rows[6][1:] == (0, None, None, None, None, sha(""), sha(""))
    assert rows[8][1:6] == (1, 0, 20000, 1, 20000000)
    assert periodic_runs(docs.limit(0)).count() == 0
