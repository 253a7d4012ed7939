"""Mixing to target weights: totals, limits, repeatability."""

import numpy as np
import pytest
from crashwx.llm.mixing import mix, mixed_documents, permuted, targets, words_taken


def test_targets_share_what_small_sources_cannot_supply():
    assert targets([100, 10, 100, 0], [3, 1, 2, 3], 315) == pytest.approx([177, 20, 118, 0])
    assert targets([10, 10], [1, 9], 30) == pytest.approx([10, 20])
    assert targets([], [], 0) == []


def test_permutation_is_one_to_one():
    for n in (1, 2, 3, 17, 1000):
        for key in (0, 5):
            out = permuted(np.arange(n), np.full(n, n), np.full(n, key))
            assert sorted(out) == list(range(n))
    assert list(permuted(np.arange(99), np.full(99, 99), np.full(99, 1))) != list(range(99))


def made_up_docs(spark):
    rows = [(i, " ".join(f"w{i}_{j}" for j in range(i % 37)), f"s{i % 3}" if i % 7 else None) for i in range(300)]
    rows += [(1000, "long " * 5000, "s0"), (1001, None, "s1"), (1002, " \t\n", None), (1003, "x y", "tiny"), (5, "a repeated id", "s1")]
    return spark.createDataFrame(rows, "doc_id long, text string, source string")


def test_sources_reach_their_targets_and_no_document_is_overused(spark):
    docs = made_up_docs(spark)
    rows = words_taken(mix(docs, (3, 1, 2), block_words=16)).collect()
    assert len(rows) == docs.count()
    by_source = {}
    for r in rows:
        assert r["taken"] <= 2 * r["size"]
        by_source.setdefault(r["source"], []).append(r)
    for own in by_source.values():
        assert sum(r["size"] for r in own) == own[0]["source_size"]
        assert sum(r["taken"] for r in own) == round(own[0]["target"])
    again = words_taken(mix(docs, (3, 1, 2), block_words=16)).collect()
    assert sorted(map(str, rows)) == sorted(map(str, again))


def test_mixed_documents_hold_the_taken_words(spark):
    docs = made_up_docs(spark).filter("doc_id != 5")
    taken = {r["id"]: r["taken"] for r in words_taken(mix(docs, (3, 1, 2), block_words=16)).collect()}
    out = mixed_documents(docs, (3, 1, 2), block_words=16)
    assert out.columns == docs.columns
    seen = {}
    for r in out.collect():
        seen[r["doc_id"]] = seen.get(r["doc_id"], 0) + len(r["text"].split())
    assert seen == {k: v for k, v in taken.items() if v}


def test_rows_with_a_common_id_yield_their_own_words(spark):
    rows = [(7, "a " * 90, 1), (7, "b " * 90, 2), (7, "b " * 90, 3), (7, "c " * 30, 4), (None, "d " * 50, 5), (None, "e " * 50, 6)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, draw int").selectExpr("*", "'web' AS source", "0 AS row")
    taken = {}
    for r in mixed_documents(docs, (1,), block_words=16).collect():
        taken[r["draw"]] = taken.get(r["draw"], 0) + len(r["text"].split())
        assert set(r["text"].split()) == {rows[r["draw"] - 1][1][0]}
    assert sum(taken.values()) == 600
    assert all(len(text.split()) <= taken[n] <= 2 * len(text.split()) for _, text, n in rows)


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string, source string")
    assert words_taken(mix(docs, (1,))).count() == 0
    assert mixed_documents(docs, (1,)).count() == 0
