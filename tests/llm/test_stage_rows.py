"""Stages that drop or change rows, on made-up tables whose keys are null or repeat and whose column names clash."""

from __future__ import annotations

import random

import corpus_pipeline
from civicrank.llm import decontaminate, line_dedup, secret_scan, simhash_dedup

COLUMNS = "doc_id long, text string, source string, copies string, taken int, _runs int, _lines int, _row int, _doc int, row int"


def prose(seed: int, words: int) -> str:
    draw = random.Random(seed)
    return " ".join(f"w{draw.randrange(5000)}" for _ in range(words))


def rows(spark, pairs):
    return spark.createDataFrame([(key, text, "a", "x", 1, 2, 3, 4, 5, 6) for key, text in pairs], COLUMNS)


def texts(df):
    return sorted(row.text or "" for row in df.collect())


def test_one_text_of_each_class_stays_whatever_its_key(spark):
    copied, single, other = (prose(seed, 200) for seed in range(3))
    docs = rows(spark, [(7, copied), (7, single), (None, copied), (None, other), (8, copied), (7, copied)])
    found = simhash_dedup.drop_near_duplicates(docs)
    assert found.schema == docs.schema and texts(found) == sorted([copied, single, other])


def test_only_contaminated_rows_go(spark):
    item, clean, other = (prose(seed, 40) for seed in range(3, 6))
    docs = rows(spark, [(1, f"{clean} {item}"), (1, clean), (None, item), (None, other), (2, None)])
    items = spark.createDataFrame([(1, item), (2, None)], "item_id long, text string")
    found = decontaminate.drop_contaminated(docs, items)
    assert found.schema == docs.schema and texts(found) == sorted(["", clean, other])
    assert decontaminate.drop_contaminated(docs, items.limit(0)).count() == 5


def test_repeated_rows_lose_the_passage_they_share_with_an_earlier_text(spark):
    passage, own = "\n".join(prose(seed, 20) for seed in range(10, 14)), prose(20, 30)
    docs = rows(spark, [(1, passage), (2, f"{own}\n{passage}"), (2, f"{own}\n{passage}"), (None, None)])
    assert texts(line_dedup.drop_repeated_lines(docs)) == sorted(["", own, own, passage])


def plain_line_dedup(documents, size):
    """Lines left of each document, all windows of ``size`` lines compared; lines are equally long."""
    places = {}
    for doc, lines in enumerate(documents):
        for at in range(len(lines) - size + 1):
            places.setdefault(tuple(lines[at:at + size]), []).append((doc, at))
    gone, held = set(), set()
    repeated = [found for found in places.values() if len(found) > 1]
    for (doc, at), *_ in repeated:
        held |= {(doc, at + i) for i in range(size)}
    for first, *later in repeated:
        for doc, at in later:
            lines = {(doc, at + i) for i in range(size)}
            gone |= lines - held if doc == first[0] else lines
    return [[line for at, line in enumerate(lines) if (doc, at) not in gone] for doc, lines in enumerate(documents)]


def test_repeated_runs_match_comparison_of_all_windows(spark):
    draw = random.Random(6)
    documents = ["ABABA", "BA", *("".join(draw.choices("ABCDEFGH", k=draw.randrange(12))) for _ in range(60))]
    assert ["".join(left) for left in plain_line_dedup(documents[:2], 2)] == ["ABA", ""]
    for size in (2, 3):
        docs = rows(spark, [(doc, "\n".join(f"{letter} x x x x" for letter in lines)) for doc, lines in enumerate(documents)])
        left = {row.doc_id: row.text for row in line_dedup.drop_repeated_lines(docs, min_words=5 * size).collect()}
        assert [[line[0] for line in left[doc].split("\n") if line] for doc in range(len(documents))] == \
            plain_line_dedup(documents, size)


def test_mix_counts_copies_anew(spark):
    docs = rows(spark, [(None, prose(seed, 50)) for seed in range(30, 40)] + [(1, prose(40, 50))] * 2)
    found = corpus_pipeline.mixture(spark, docs, "").collect()
    assert found and all(row.taken == 50 * row.copies and row._row == 4 for row in found)


def test_ledger_of_a_stopped_scan_is_no_ledger(spark, tmp_path):
    (tmp_path / "ledger" / "_temporary").mkdir(parents=True)
    docs = rows(spark, [(1, "AKIA" + "B" * 12)])  # made up for this test
    for _ in range(2):
        assert [len(row.spans) for row in secret_scan.scan_versions(docs, str(tmp_path / "ledger")).collect()] == [1]
