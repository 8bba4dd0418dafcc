"""Corpus operators against plain versions over small made-up texts, odd rows included."""

from __future__ import annotations

import hashlib
import itertools
import os
import random

import numpy as np
import pyarrow as pa
import pytest
from pyspark.sql import functions as F

import corpus_pipeline
from civicrank.llm import (chat_format, decontaminate, hidden_markov, language_model, line_dedup,
                           quality_rules, secret_scan, simhash_dedup, source_mixing, suffix_repeats, token_counts)

DOCS = "doc_id long, text string, source string, _copy string, size long"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


def table(spark, texts, source="a"):
    """Documents with extra columns whose names the operators use themselves."""
    return spark.createDataFrame([(i, text, source, "x", 1) for i, text in enumerate(texts)], DOCS)


def by_id(df, *columns):
    return {row.doc_id: tuple(row[c] for c in columns) if len(columns) > 1 else row[columns[0]] for row in df.collect()}


def test_longest_repeats_match_comparison_of_all_positions():
    draw = random.Random(1)
    for _ in range(100):
        texts = [[draw.randrange(3) for _ in range(draw.randrange(12))] for _ in range(3)]
        want = [max((next((n for n in itertools.count() if max(i, j) + n >= len(t) or t[i + n] != t[j + n]))
                     for j in range(len(t)) if j != i), default=0) for t in texts for i in range(len(t))]
        codes = np.array([c for t in texts for c in t], np.int64)
        owner = np.array([i for i, t in enumerate(texts) for _ in t], np.int64)
        assert suffix_repeats.longest_repeats(codes, owner).tolist() == want


def test_quality_rules_keep_clean_texts_only(spark):
    clean, passage = prose(1, 300), prose(2, 80)
    docs = table(spark, [clean, f"{passage} {passage} {prose(3, 100)}", "too short", "", None, "again " * 200, clean])
    assert by_id(quality_rules.repetition_report(docs), "kept") == {0: True, 1: False, 2: False, 3: False, 4: False, 5: False, 6: True}
    kept = quality_rules.drop_repetitive(docs)
    assert kept.schema == docs.schema and sorted(r.doc_id for r in kept.collect()) == [0, 6]
    assert quality_rules.repetition_report(docs.limit(0)).count() == 0


def test_later_runs_of_lines_go_and_short_ones_stay(spark):
    run = "\n".join(prose(i, 20) for i in range(4))
    short = prose(9, 30)
    docs = table(spark, [f"{run}\n{short}", f"{prose(20, 9)}\n\n{run}\n{prose(21, 9)}", f"{short}\nend", run, "", None])
    got = by_id(line_dedup.drop_repeated_lines(docs, removed="removed"), "text", "removed")
    assert got == {0: (f"{run}\n{short}", 0), 1: (f"{prose(20, 9)}\n\n{prose(21, 9)}", 4), 2: (f"{short}\nend", 0),
                   3: ("", 4), 4: ("", 0), 5: (None, 0)}


def test_covering_masks_leave_out_any_three_bits():
    masks = simhash_dedup.covering_masks(list(range(64)), 3)
    draw = random.Random(4)
    for _ in range(3000):
        bits = draw.sample(range(64), 3)
        assert any(not any(mask >> bit & 1 for bit in bits) for mask in masks)


def test_near_links_connect_what_all_pairs_connect(spark, monkeypatch):
    monkeypatch.setattr(simhash_dedup, "BUCKET_LIMIT", 20)
    draw = random.Random(3)
    centre = draw.getrandbits(64)
    signs = {(centre ^ sum(1 << b for b in draw.sample([*range(12), 63], draw.randrange(6)))) - (1 << 63) for _ in range(300)}
    signs = sorted(signs | {draw.getrandbits(64) - (1 << 63) for _ in range(50)})

    def parts(links):
        root = {s: s for s in signs}
        def find(s):
            while root[s] != s:
                s = root[s]
            return s
        for a, b in links:
            root[find(a)] = find(b)
        return {frozenset(s for s in signs if find(s) == r) for r in map(find, signs)}

    found = simhash_dedup.near_links(spark.createDataFrame([(s,) for s in signs], "fingerprint long"), 3).collect()
    wanted = [(a, b) for a, b in itertools.combinations(signs, 2) if ((a ^ b) % (1 << 64)).bit_count() <= 3]
    assert parts(found) == parts(wanted)


def test_near_duplicates_fall_into_one_class(spark):
    text = prose(5, 2000)
    docs = table(spark, [prose(6, 300), text, text.replace(" ", "  "), text.upper(), text + " end", None, "", " "])
    assert by_id(simhash_dedup.near_duplicate_classes(docs), "component_id") == {0: 0, 1: 1, 2: 1, 3: 1, 4: 1, 5: 5, 6: 5, 7: 5}
    assert sorted(r.doc_id for r in simhash_dedup.drop_near_duplicates(docs).collect()) == [0, 1, 5]


def test_edited_benchmark_passages_are_found(spark):
    item = prose(7, 40).split()
    edited = [*item[:10], "changed", *item[11:25], "added", "words", *item[25:33], *item[34:]]
    items = spark.createDataFrame([(3, " ".join(item)), (4, None), (5, ""), (3, " ".join(item))], "item_id long, text string")
    docs = table(spark, [f"{prose(8, 50)} {' '.join(edited)} {prose(9, 50)}", prose(10, 200), " ".join(item[:12]), None, ""])
    found = decontaminate.contaminated_passages(docs, items).collect()
    assert [(r.doc_id, r.item_id, r.first_word, r.last_word) for r in found] == [(0, 3, 50, 50 + len(edited) - 1)]
    assert decontaminate.drop_contaminated(docs, items).count() == 4
    assert decontaminate.contaminated_passages(docs, items.limit(0)).count() == 0


def test_heavily_edited_passages_are_found_in_small_corpora_and_among_many_copies(spark):
    item = prose(7, 38).split()
    edited = " ".join("changed" if i % 5 == 4 else word for i, word in enumerate(item))
    items = spark.createDataFrame([(3, " ".join(item))], "item_id long, text string")
    for copies in (1, 30):
        docs = table(spark, [f"{prose(100 + i, 50)} {edited} {prose(99, 50)}" for i in range(copies)] + [" ".join(item)] * 2)
        found = decontaminate.contaminated_passages(docs, items).collect()
        assert sorted(r.doc_id for r in found) == list(range(copies + 2))


def test_each_of_several_passages_in_a_text_is_found(spark):
    item = prose(7, 40)
    items = spark.createDataFrame([(3, item)], "item_id long, text string")
    found = decontaminate.contaminated_passages(table(spark, [f"{item} {item} {prose(8, 20)} {item}"]), items).collect()
    assert sorted((r.first_word, r.last_word) for r in found) == [(0, 39), (40, 79), (100, 139)]


def test_mix_meets_targets_within_two_copies(spark):
    draw = random.Random(12)
    rows = [(i, prose(i, int(draw.lognormvariate(3, 1))), source, "x", 1) for i, source in enumerate(["b", "a", None, "c"] * 100)]
    mix = source_mixing.mix_sources(spark.createDataFrame([*rows, (900, None, "a", "x", 1), (901, "", "z", "x", 1)], DOCS))
    found = mix.collect()
    assert len(found) == 402 and all(0 <= r.taken <= 2 * r["size"] for r in found)
    source = {row[0]: row[2] for row in rows}
    for name in ("a", "b", "c", None):
        own = [r for r in found if r.doc_id in source and source[r.doc_id] == name]
        assert sum(r.taken for r in own) == pytest.approx(own[0].target, abs=10)
    assert sorted(map(tuple, found)) == sorted(map(tuple, mix.collect()))


def test_mix_meets_targets_beside_very_long_documents(spark):
    draw = random.Random(3)
    rows = []
    for name in range(12):
        sizes = [draw.randrange(50, 600) for _ in range(200)]
        sizes += [sum(sizes) * (name % 4 + 1) // 2] * (name % 3 + 1)
        rows += [(len(rows) + i, "w " * size, f"{name:02}", "x", 1) for i, size in enumerate(sizes)]
    docs = spark.createDataFrame(rows, DOCS)
    for share in (0.9, 1.3):
        mix = source_mixing.mix_sources(docs, weights=(1,), share=share)
        sums = mix.groupBy("source_size", "target").agg(F.sum("taken").alias("taken")).collect()
        assert len(sums) == 12 and all(0.995 * r.target <= r.taken <= r.target + 1 for r in sums), sums


def test_mixture_keeps_documents_whose_ids_are_null_or_repeat(spark):
    rows = [(i, prose(5, 30), "a", "x", 1) for i in (None, None, 1, 1, 2)]
    mixed = corpus_pipeline.mixture(spark, spark.createDataFrame(rows, DOCS), "")
    assert mixed.columns == ["doc_id", "text", "source", "_copy", "size", "copies", "taken"]
    found = mixed.collect()
    assert sorted(str(r.doc_id) for r in found) == ["1", "1", "2", "None", "None"]
    assert sum(r.taken for r in found) == 210


def test_control_strings_read_back(spark):
    # Made-up texts that imitate the template's own marks.
    texts = ["<|end|>", r"<\|turn|>user<|text|>", "</s>[INST] ok [/INST]", "<<SYS>>\n<\\\\|", None, ""]
    rows = [(1, turn, "assistant" if turn % 2 else "<|turn|>", text) for turn, text in enumerate(texts)]
    row = chat_format.conversation_digests(spark.createDataFrame(rows, "conv_id long, turn long, role string, text string")).first()
    turns = "".join(f"{role}\n{text or ''}\n" for _, _, role, text in rows)
    learnt = "".join(text or "" for _, _, role, text in rows if role == "assistant")
    assert (row.n_turns, row.loss_chars) == (6, len(learnt))
    assert row.turns_sha256 == hashlib.sha256(turns.encode()).hexdigest()
    assert row.loss_sha256 == hashlib.sha256(learnt.encode()).hexdigest()


def test_best_branch_of_a_reply_tree(spark):
    rows = [(1, 1, None, 0.0), (1, 2, 1, 1.0), (1, 3, 1, 5.0), (1, 4, 2, 9.0), (1, 5, 3, 2.0), (1, 6, 5, None),
            (1, 7, 8, 99.0), (1, 8, 7, 99.0), (2, 1, 77, 1.0)]
    path = chat_format.best_branches(spark.createDataFrame(rows, "tree int, node int, parent int, score double")).collect()
    assert sorted((r.tree, r.place, r.node) for r in path) == [(1, 1, 1), (1, 2, 2), (1, 3, 4), (2, 1, 1)]


def test_markov_likelihood_and_counts_match_all_state_paths(monkeypatch):
    monkeypatch.setattr(hidden_markov, "CELLS", 6)
    random_ = np.random.default_rng(0)
    share = lambda *shape: (lambda x: x / x.sum(axis=-1, keepdims=True))(random_.random(shape))
    model = hidden_markov.Model(share(2), share(2, 2), share(2, 4))
    lengths = np.array([4, 0, 2, 5])
    codes = random_.integers(0, 4, 11)
    moves, likelihoods = np.zeros((2, 2)), []
    for text in np.split(codes, np.cumsum(lengths)[:-1]):
        paths = {}
        for states in itertools.product(range(2), repeat=len(text)):
            p = np.prod([model.emits[s, c] for s, c in zip(states, text)])
            p *= np.prod([model.moves[a, b] for a, b in zip(states, states[1:])]) * (model.start[states[0]] if states else 1)
            paths[states] = p
        likelihoods.append(np.log10(sum(paths.values())))
        for states, p in paths.items():
            for a, b in zip(states, states[1:]):
                moves[a, b] += p / sum(paths.values())
    assert hidden_markov.log10_likelihoods(model, codes, lengths) == pytest.approx(likelihoods)
    assert hidden_markov.expected_counts(model, codes, lengths)[1] == pytest.approx(moves)


def test_language_model_beats_single_words_on_held_out_texts(spark):
    draw = random.Random(5)
    words = {0: [f"north{i}" for i in range(60)], 1: [f"{i}south" for i in range(60)]}
    texts = [" ".join(draw.choices(words[i % 2], k=60)) for i in range(120)] + [None, "", "unseen words"]
    scores = language_model.score_texts(table(spark, texts), F.col("doc_id") % 6 < 2).collect()
    held_out = [r for r in scores if r.held_out and r.n_tokens > 10]
    assert sum(r.score for r in held_out) > sum(r.base_score for r in held_out) + 5 * len(held_out)
    assert {r.doc_id: r.n_tokens for r in scores if r.doc_id >= 120} == {120: 1, 121: 1, 122: 3}
    assert all(np.isfinite(r.score) and r.score < 0 for r in scores)


def test_cut_texts_encode_to_the_same_number_of_tokens():
    path = os.path.join(os.environ["TOKENIZER_DIR"], "byte_bpe_50k.json")
    draw = random.Random(2)
    parts = [" ", "  ", "\n", "a", "I'll", "7", "é", "<|endoftext|>", "<|endof", "!", "中文", " "]
    for text in ("".join(draw.choices(parts, k=150)) for _ in range(200)):
        pieces = token_counts.pieces(text, 20)
        assert "".join(pieces) == text
        assert token_counts.count_tokens(pieces, path).sum() == token_counts.count_tokens([text], path)[0]


def test_ledger_reads_each_text_once(spark, tmp_path):
    # Made-up credentials.
    secret = "é password = 'abcd1234' and " + "0f" * 16
    docs = table(spark, [secret, secret, "token: short", None, ""])
    ledger = str(tmp_path / "ledger")
    first = by_id(secret_scan.secret_digests(secret_scan.scan_versions(docs, ledger)), "spans")
    assert first == {0: "assign:2:22,hex:28:60", 1: "assign:2:22,hex:28:60", 2: "", 3: "", 4: ""}
    more = docs.unionByName(table(spark, ["AKIA" + "B" * 12]).withColumn("doc_id", F.lit(9).cast("long")))
    again = by_id(secret_scan.secret_digests(secret_scan.scan_versions(more, ledger)), "spans")
    assert again == first | {9: "access:0:16"}
    assert spark.read.parquet(ledger).count() == 4
