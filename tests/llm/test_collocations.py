"""Collocations against plain counting of every phrase, over small made-up texts."""

from __future__ import annotations

import random
import re
from collections import Counter

import numpy as np

from civicrank.llm import collocations as module
from civicrank.llm.collocations import collocations, frequent_phrases, summarise


def plain_counts(rows: list[tuple]) -> tuple[dict[str, Counter], Counter]:
    counts, total = {}, Counter()
    for _, text, lang in rows:
        of = counts.setdefault(lang or "und", Counter())
        lower = re.sub("[A-Z]", lambda letter: letter[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lower):
            words = re.findall(r"[^\x20\x09]+", piece)
            total[lang or "und"] += len(words)
            of.update(" ".join(words[i:i + n]) for n in range(1, 6) for i in range(len(words) - n + 1))
    return counts, total


def plain_collocations(rows: list[tuple], threshold: int, most: int) -> list[tuple]:
    out = []
    counts, total = plain_counts(rows)
    for lang, of in counts.items():
        frequent = {phrase: times for phrase, times in of.items() if times >= threshold and " " in phrase}
        scored = []
        for phrase, a in frequent.items():
            if any(f" {phrase} " in f" {other} " and other != phrase and times >= a for other, times in frequent.items()):
                continue
            words = phrase.split(" ")
            cuts = [(1000 * a * total[lang] // (of[" ".join(words[:k])] * of[" ".join(words[k:])]), k) for k in range(1, len(words))]
            score, k = min(cuts)
            scored.append((-score, -a, phrase.encode(), of[" ".join(words[:k])], of[" ".join(words[k:])]))
        out += [(lang, rank, phrase.decode(), -a, l, r, total[lang], -score)
                for rank, (score, a, phrase, l, r) in enumerate(sorted(scored)[:most], 1)]
    return sorted(out)


def made_rows(seed: int) -> list[tuple]:
    draw = random.Random(seed)
    rows = []
    for i in range(400):
        words = [draw.choice(["the", "The", "of", "end", "ÄRA", "ära", "x"]) if draw.random() < 0.6 else f"w{draw.randrange(400)}"
                 for _ in range(draw.randrange(60))]
        if draw.random() < 0.3:
            words[5:5] = "new york city council of".split()
        text = "".join(word + draw.choice([" ", " ", "  ", "\t", ", ", ".", "\n"] if draw.random() < 0.3 else [" "]) for word in words)
        rows.append((i, text, draw.choice(["en", "en", "de", None])))
    return rows + [(1, None, "en"), (2, "", None), (3, "lone", "fr"), (None, "the end " * 3000, "en")] + [(9, "again and again", "de")] * 30


def test_collocations_equal_plain_counting(spark):
    rows = made_rows(1)
    docs = spark.createDataFrame([(*row, "-") for row in rows], "doc_id long, text string, lang string, phrase string")
    found = collocations(frequent_phrases(docs, threshold=20), most=25).collect()
    assert sorted(map(tuple, found)) == plain_collocations(rows, 20, 25)
    assert collocations(frequent_phrases(docs.limit(0))).count() == 0


def test_small_summaries_lose_no_frequent_phrase(spark, monkeypatch):
    monkeypatch.setattr(module, "SPARE", 1)
    rows = made_rows(2)
    docs = spark.createDataFrame(rows, "doc_id long, text string, lang string").repartition(6)
    found = {(r.lang, r.phrase): r.times for r in frequent_phrases(docs, threshold=15).where("words > 0").collect()}
    counts, _ = plain_counts(rows)
    assert found == {(lang, phrase): times for lang, of in counts.items() for phrase, times in of.items() if times >= 15}


def test_merged_summaries_keep_what_exceeds_mass_over_capacity():
    draw = np.random.default_rng(3)
    values = np.minimum(draw.geometric(0.02, 20000), 3000).astype(np.uint32)
    keys, counts, lowered = np.zeros(0, np.uint32), np.zeros(0, np.int64), 0
    for part in np.array_split(values, 40):
        own, times = np.unique(part, return_counts=True)
        keys, counts, lower = summarise(np.append(keys, own), np.append(counts, times), 60)
        lowered += lower
        assert len(keys) <= 60
    assert lowered <= len(values) / 61
    true = dict(zip(*np.unique(values, return_counts=True)))
    assert all(0 <= true[key] - count <= lowered for key, count in zip(keys, counts))
    assert {key for key, count in true.items() if count > lowered} <= set(keys)
