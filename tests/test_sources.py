"""Delimited readers: Latin-1 text, variable genre flags, empty fields."""

from __future__ import annotations

from civicrank.sources import delimited


def genres(spark):
    names = ["unknown", "Aquatics", "Arts & Crafts", "Day Camps"] + [f"Genre {i}" for i in range(4, 19)]
    return spark.createDataFrame(list(enumerate(names)), "position int, name string")


def test_read_items_latin1_and_flags(spark, tmp_path):
    # Made-up program lines: an accented title, several flags set, no flag set,
    # an empty title and a short flag list.
    lines = [
        "10|Café Pottery \"Level 2\"|18-Apr-2023||http://x/10|0|0|1|1" + "|0" * 15,
        "11|Señor's Swim||||" + "|".join(["0"] * 19),
        "12||01-Jan-2024|||0|1" + "|0" * 16,
        "13|Short flags||||0|0|0",
    ]
    path = tmp_path / "u.item"
    path.write_bytes(("\n".join(lines) + "\n").encode("latin-1"))
    rows = {r.item_id: r for r in delimited.read_items(spark, str(path), genres(spark)).collect()}
    assert rows[10].item_name == 'Café Pottery "Level 2"' and rows[10].category == "Arts & Crafts"
    assert rows[11].item_name == "Señor's Swim" and rows[11].category == "unknown"
    assert rows[12].item_name is None and rows[12].category == "Aquatics"
    assert rows[13].category == "unknown"


def test_read_interactions_keeps_score_text(spark, tmp_path):
    path = tmp_path / "u.data"
    path.write_bytes("1\t2\t 4\t100\n\t3\t\t200\n5\t6\tfive\t\n".encode("latin-1"))
    rows = delimited.read_interactions(spark, str(path)).collect()
    assert [tuple(r) for r in rows] == [(1, 2, " 4", 100), (None, 3, None, 200), (5, 6, "five", None)]


def test_load_raw_round_trip(spark, tmp_path):
    inter = tmp_path / "u.data"
    inter.write_bytes("1\t2\t4.5\t100\n".encode("latin-1"))
    items = tmp_path / "u.item"
    items.write_bytes("2|Crème, brûlée class||||0|1\n".encode("latin-1"))
    back, items_back = delimited.load_raw(spark, str(inter), str(items), genres(spark), str(tmp_path / "out"))
    assert [tuple(r) for r in back.collect()] == [(1, 2, "4.5", 100)]
    assert [tuple(r) for r in items_back.collect()] == [(2, "Crème, brûlée class", "Aquatics")]
