"""Similarity groups against a comparison of all pairs. The texts are made up for the tests."""

import random

import pytest

from crashwx.llm import jaccard_join


def shingles(text, width):
    words = "".join(c.lower() if c.isascii() else c for c in text or "").split()
    return frozenset(tuple(words[i:i + width]) for i in range(max(1, len(words) - width + 1))) if words else frozenset()


def all_pairs(rows, width, percent):
    sets = [(i, shingles(text, width)) for i, text in rows]
    group = {i: i for i, _ in rows}

    def top(i):
        while group[i] != i:
            i = group[i]
        return i

    for i, a in sets:
        for j, b in sets:
            if a and i < j and 100 * len(a & b) >= percent * len(a | b) and top(i) != top(j):
                group[max(top(i), top(j))] = min(top(i), top(j))
    return {(i, len(s), top(i)) for i, s in sets}


def made_up_rows(seed):
    """Copies with more and more changed words around the limit, and texts that share one long passage."""
    draw = random.Random(seed)
    passage = " ".join(f"p{k}" for k in range(30))
    base = [f"w{draw.randrange(500)}" for _ in range(150)]
    rows = [(0, None), (1, ""), (2, " \n"), (3, "Two words"), (4, "two WORDS"), (5, "words two"), (6, " ".join(base))]
    for i in range(7, 250):
        words = list(base)
        for _ in range(i % 8):
            words[draw.randrange(len(words))] = f"x{draw.randrange(10**6)}"
        rows.append((i, " ".join(words[i % 5:])))
    for i in range(250, 330):
        rows.append((i, passage + " " + " ".join(f"w{draw.randrange(900)}" for _ in range(draw.randrange(12)))))
    return rows + [(400, rows[20][1]), (401, rows[20][1].upper())]


@pytest.mark.parametrize("seed, percent, cell", [(1, 85, 400_000), (2, 85, 6_000), (3, 70, 20_000)])
def test_equals_all_pairs(spark, monkeypatch, seed, percent, cell):
    monkeypatch.setattr(jaccard_join, "CELL_COST", cell)
    rows = made_up_rows(seed)
    docs = spark.createDataFrame(rows, "doc_id long, text string").selectExpr("*", "1 AS part", "2 AS least").repartition(4)
    found = jaccard_join.similar_groups(docs, percent=percent)
    assert {tuple(row) for row in found.collect()} == all_pairs(rows, 4, percent)


def test_odd_rows(spark):
    text = "one two three four five"
    docs = spark.createDataFrame([(None, text), (7, text), (7, text), (9, text)], "doc_id long, text string")
    found = jaccard_join.similar_groups(docs)
    assert sorted(tuple(row) for row in found.collect()) == [(7, 2, 7), (7, 2, 7), (9, 2, 7)]
    assert jaccard_join.similar_groups(docs.limit(0)).count() == 0


def test_entries_of_shingles_move_once(spark, monkeypatch):
    """Nearly all shingles have one holder, so a further shuffle by shingle would double the disk space."""
    plans, stored = {}, jaccard_join.stage

    def recording(df, name):
        plans[name] = df._jdf.queryExecution().executedPlan().toString()
        return stored(df, name)

    monkeypatch.setattr(jaccard_join, "stage", recording)
    entries = spark.createDataFrame([(1, 9, 5, True), (2, 9, 5, False), (2, 9, 6, True), (3, 9, 7, False), (4, 9, 7, False)],
                                    "id long, n_shingles long, token long, in_matrix boolean")
    found, _ = jaccard_join._grouped(entries, 85)
    assert {(row["id"], row["token"]) for row in found.collect()} == {(1, 5), (2, 5)}
    assert plans["shared-shingles"].count("Exchange") == 1 and "Join" not in plans["shared-shingles"]
