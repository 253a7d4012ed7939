"""Near-duplicate groups against a brute-force comparison of all pairs."""

import random

import pytest
from crashwx.llm import near_duplicates
from crashwx.llm.near_duplicates import drop_near_duplicates, duplicate_groups


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return {tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))} if words else set()


def brute_force(rows, width):
    sets = [(i, shingles(t, width)) for i, t in rows]
    group = {i: i for i, _ in rows}
    changed = True
    while changed:
        changed = False
        for i, a in sets:
            for j, b in sets:
                if a and group[i] < group[j] and 100 * len(a & b) >= 80 * len(a | b):
                    group[j], changed = group[i], True
                elif a and group[j] < group[i] and 100 * len(a & b) >= 80 * len(a | b):
                    group[i], changed = group[j], True
    return group


def made_up_rows():
    """Copies of one text with more and more changed words, so that many pairs lie near the limit."""
    draw = random.Random(3)
    base = [f"w{draw.randrange(500)}" for _ in range(120)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Two words"), (4, "two WORDS"), (5, "words two"), (6, " ".join(base))]
    for i in range(7, 160):
        words = list(base)
        for _ in range(i % 9):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    rows += [(i, " ".join(f"w{draw.randrange(500)}" for _ in range(40))) for i in range(160, 200)]
    return rows + [(200, rows[20][1]), (201, rows[20][1].upper())]


@pytest.mark.parametrize("width", [4, 5])
def test_groups_match_brute_force(spark, width):
    rows = made_up_rows()
    docs = spark.createDataFrame(rows, "doc_id long, text string")
    found = {r["id"]: r for r in duplicate_groups(docs, shingle_words=width).collect()}
    assert {i: r["component_id"] for i, r in found.items()} == brute_force(rows, width)
    assert {i: r["n_shingles"] for i, r in found.items()} == {i: len(shingles(t, width)) for i, t in rows}


def test_crowded_buckets_are_compared_in_parts(spark, monkeypatch):
    monkeypatch.setattr(near_duplicates, "CELL_COST", 9000)
    rows = made_up_rows()
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert {r["id"]: r["component_id"] for r in found} == brute_force(rows, 4)


def test_links_between_edited_copies_are_not_lost(spark):
    """Every copy has two changed words, so only copies changed at close places are linked."""
    draw = random.Random(5)
    base = [f"w{i}" for i in range(120)]
    rows = []
    for i in range(150):
        words = list(base)
        for place in draw.sample(range(120), 2):
            words[place] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words)))
    found = duplicate_groups(spark.createDataFrame(rows, "doc_id long, text string"), shingle_words=4).collect()
    assert {r["id"]: r["component_id"] for r in found} == brute_force(rows, 4)


def test_one_document_of_a_group_stays(spark):
    text = " ".join(f"word{i}" for i in range(60))
    docs = spark.createDataFrame([(3, text, "a", 1), (2, text + " end", None, 2), (None, text, "c", 3), (9, "other", "d", 4),
                                  (9, "other", "d", 4)], "doc_id long, text string, component_id string, bucket int")
    rows = drop_near_duplicates(docs).collect()
    assert sorted(map(str, (tuple(r) for r in rows))) == sorted(map(str, [
        (2, text + " end", None, 2), (None, text, "c", 3), (9, "other", "d", 4), (9, "other", "d", 4)]))


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert duplicate_groups(docs).count() == 0
