"""Sharding, URL lists, token trees, language identification and vector search on small tables."""

import datetime
import os
import random
from collections import Counter

import numpy as np
from crashwx.llm import jobs, vector_search
from crashwx.llm.byte_bpe import encode, encoding_of
from crashwx.llm.language_id import predict, train
from crashwx.llm.sharding import assign_shards, lookup_table
from crashwx.llm.token_trees import apply_edits, build, count_after_edits
from crashwx.llm.url_filters import judge_captures
from crashwx.llm.vector_search import top_inner_products
from pyspark.sql import functions as F


def test_lookup_table_is_even_and_stable():
    names = [f"s{i}" for i in range(20)]
    table = lookup_table(names, 10_007)
    sizes = Counter(table)
    assert max(sizes.values()) - min(sizes.values()) <= 1
    smaller = lookup_table(names[:-1], 10_007)
    moved = sum(a != b for a, b in zip(table, smaller) if a != 19)
    assert moved < 0.05 * len(table)


def test_every_row_gets_a_shard(spark):
    docs = spark.createDataFrame([(i % 50, f"t{i}", "old") for i in range(100)] + [(None, f"n{i}", None) for i in range(99)],
                                 "doc_id long, text string, shard string")
    rows = assign_shards(docs, ["a", "b", "c"]).collect()
    assert len(rows) == 199 and {r["shard"] for r in rows} == {"a", "b", "c"}
    by_key = {}
    for r in rows:
        if r["doc_id"] is not None:
            by_key.setdefault(r["doc_id"], set()).add(r["shard"])
    assert all(len(s) == 1 for s in by_key.values())
    assert len({r["shard"] for r in rows if r["doc_id"] is None}) == 3


def test_captures_follow_the_list_of_their_day(spark):
    def day(n):
        return datetime.date(2024, 1, n)

    entries = spark.createDataFrame([("example.com", day(5), True), ("ok.example.com", day(7), False), ("Example.com", day(20), False),
                                     ("twice.org", day(3), False), ("twice.org", day(3), True), (None, day(1), True), ("x.org", None, True)],
                                    "host string, listed_on date, blocked boolean")
    cases = [("http://www.example.com/a", 4, False), ("http://www.example.com/a", 5, True), ("http://ok.example.com", 6, True),
             ("https://a.OK.example.com:8080/x?y", 7, False), ("http://example.com", 19, True), ("http://example.com", 20, False),
             ("http://twice.org/", 3, True), ("http://notexample.com", 9, False), ("no url at all", 9, False), (None, 9, False),
             ("http://x.org", 9, False), ("http://example.com", None, False), ("http://example.com", 19, True)]
    captures = spark.createDataFrame([(i, u, day(d) if d else None, "?") for i, (u, d, _) in enumerate(cases)],
                                     "page_id int, url string, fetched_on date, rule string")
    rows = {r["page_id"]: r["blocked"] for r in judge_captures(captures, entries).collect()}
    assert rows == {i: blocked for i, (_, _, blocked) in enumerate(cases)}
    assert judge_captures(captures, entries.limit(0)).filter("blocked").count() == 0


def test_hosts_of_urls_that_break_the_standard(spark):
    entries = spark.createDataFrame([("example.com", datetime.date(2024, 1, 1), True)], "host string, listed_on date, blocked boolean")
    # Made-up URLs as crawls hold them.
    hosts = {"http://bad.example.com/a|b": "bad.example.com", "http://example.com/a b": "example.com", "http://example.com/100%": "example.com",
             "http://example.com?q={x}": "example.com", "https://my_shop.example.com:8080#a": "my_shop.example.com",
             " HTTP://me:pass@Example.com.:80/x@other.org": "example.com", "http://example.com\\@other.org": "example.com",
             "//example.com/x": "example.com", "http://other.org/?u=http://example.com/": "other.org", "http://[::1]:80/x|y": "[::1]",
             "http://example.com@other.org/{x}": "other.org", "http:///example.com": None, "mailto:me@example.com": None, "example.com/a": None}
    captures = spark.createDataFrame([(u, datetime.date(2024, 1, 2)) for u in hosts], "url string, fetched_on date")
    rows = judge_captures(captures, entries).collect()
    assert {r["url"]: r["host"] for r in rows} == hosts
    assert all(r["blocked"] == (r["host"] or "").endswith("example.com") for r in rows)


def rank_file():
    return os.path.join(os.environ["TOKENIZER_DIR"], jobs.RANK_FILE)


def after(text, edits):
    parts, end = [], 0
    for start, stop, new in sorted(edits, key=lambda e: e[:2]):
        start = min(max(start, end), len(text))
        parts += [text[end:start], new]
        end = min(max(stop, start), len(text))
    return "".join([*parts, text[end:]])


def test_edited_trees_count_like_fresh_texts():
    encoding = encoding_of(open(rank_file(), "rb").read())
    draw = random.Random(4)
    for turn in range(300):
        text = "".join(draw.choice(["word", " ", "\n", "é", "12", ".", "  ", "I'm"]) for _ in range(draw.choice((0, 3, 60, 200))))
        edits = [(a := draw.randrange(len(text) + 2), a + draw.choice((0, 1, 9, 40)), draw.choice(("", " ", "new", " a\nb ", "9")))
                 for _ in range(draw.randrange(4))]
        tree = build(encoding, text, leaf=10)
        assert tree.total == len(encode(encoding, text))
        apply_edits(encoding, tree, text, edits)
        assert tree.total == len(encode(encoding, after(text, edits))), (text, edits)
        half = len(tree.sums) // 2
        assert all(tree.sums[i] == tree.sums[2 * i] + tree.sums[2 * i + 1] for i in range(1, half))


def test_only_edited_leaves_are_encoded(spark):
    text = "some plain words " * 2000
    docs = spark.createDataFrame([(1, text), (2, None), (3, "x"), (None, "y")], "doc_id long, text string")
    edits = spark.createDataFrame([(1, 500, 505, "other"), (8, 0, 0, "no such text"), (None, 0, 1, "z"), (3, None, 1, "q")],
                                  "doc_id long, start int, stop int, replacement string")
    rows = {r["id"]: r for r in count_after_edits(docs, edits, rank_file()).collect()}
    assert 0 < rows[1]["encoded_again"] < 5000 and rows[2]["n_tokens"] == 0 and rows[3]["n_tokens"] == 1 and len(rows) == 4


def test_languages_of_held_out_documents(spark, sf_dir):
    rows = jobs.document_languages(spark, sf_dir).alias("p").join(
        spark.read.parquet(f"{sf_dir}/documents.parquet"), "doc_id").filter("held_out AND lang IS NOT NULL")
    assert rows.filter("lang_pred = lang").count() > 0.97 * rows.count()


def test_languages_of_odd_texts(spark):
    english, german = "the cat and the dog went to the house ", "der Hund und die Katze gehen nach Hause "
    docs = spark.createDataFrame([(i, (english, german)[i % 2] * (1 + i % 5), ("en", "de")[i % 2]) for i in range(60)] + [
        (100, None, "en"), (101, "", "de"), (102, "123 ?!", None), (103, "é", None), (104, "the house", None)],
        "doc_id long, text string, lang string")
    model = train(docs)
    out = {r["id"]: r for r in predict(docs, model).collect()}
    assert [out[i]["language"] for i in (100, 101, 102)] == ["und"] * 3
    assert out[103]["language"] in ("en", "de") and out[104]["language"] == "en" and out[1]["language"] == "de"
    assert all(0 <= r["score"] <= 1 for r in out.values())
    assert train(docs.limit(0)) is None
    assert {r["language"] for r in predict(docs, None).collect()} == {"und"}


def test_every_label_is_learned(spark):
    docs = spark.createDataFrame([(i, f"{chr(0x4e00 + i % 230)} " * 9, f"l{i % 230:03d}") for i in range(4600)], "doc_id long, text string, lang string")
    model = train(docs)
    assert model.languages == [f"l{i:03d}" for i in range(230)]
    assert predict(docs, model).filter("language = format_string('l%03d', id % 230)").count() > 0.95 * 4600


def test_search_matches_brute_force(spark):
    draw = np.random.default_rng(6)
    vectors = draw.normal(0, 0.2, (700, 12)).astype(np.float32)
    vectors[100:110] = vectors[0]
    rows = [(i, v.tolist()) for i, v in enumerate(vectors)] + [(900, None), (920, [1.0, None]), (940, [float("nan")] * 12), (960, [])]
    table = spark.createDataFrame(rows, "vec_id long, embedding array<float>").repartition(3)
    whole = np.floor(64 * vectors.astype(np.float64)).astype(np.int64)
    expected = set()
    for q in range(0, 700, 20):
        ranked = sorted((-int(whole[q] @ whole[i]), i) for i in range(700) if i != q)[:20]
        expected |= {(q, r + 1, i, -s) for r, (s, i) in enumerate(ranked)}
    for per_pass in (1000, 10):
        found = top_inner_products(table, F.col("vec_id") % 20 == 0, queries_per_pass=per_pass)
        assert {tuple(r) for r in found.collect()} == expected
    few = top_inner_products(table.filter("vec_id < 3"), F.lit(True))
    assert few.count() == 6
    assert top_inner_products(table.limit(0), F.lit(True)).count() == 0


def test_repeated_query_rows_ask_once(spark):
    """Copies of a query are neither its results nor a reason to return fewer or doubled ones."""
    draw = np.random.default_rng(8)
    vectors = [(i, draw.normal(size=8).tolist()) for i in range(60)]
    table = spark.createDataFrame(vectors + [vectors[0]] * 30, "vec_id long, embedding array<double>")
    whole = {i: np.floor(64 * np.array(v)) for i, v in vectors}
    ranked = sorted((-int(whole[0] @ whole[i]), i) for i in range(1, 60))[:20]
    found = top_inner_products(table, F.col("vec_id") % 2 == 0).filter("query_id = 0").collect()
    assert {tuple(r) for r in found} == {(0, r + 1, i, -s) for r, (s, i) in enumerate(ranked)} and len(found) == 20


def test_crowded_blocks_are_scored_in_one_product(monkeypatch):
    numbers = np.random.default_rng(5)
    vectors = numbers.integers(-9, 10, (300, 12)).astype(float)
    # The last terms are small, so that they are not essential.
    vectors[:, 6:] = np.sign(vectors[:, 6:])
    queries, ids = vectors[:40], np.arange(300)
    scores = queries @ vectors.T
    floors = np.sort(scores, axis=1)[:, -20]
    expected = {(q, v, scores[q, v]) for q, v in np.argwhere(scores >= floors[:, None]) if q != v}

    def found(share):
        monkeypatch.setattr(vector_search, "_CROWDED", share)
        return set(zip(*vector_search.best_in_block(vectors, ids, queries, ids[:40], floors)))

    assert found(1) == expected

    def gathered(*_):
        raise AssertionError("terms were gathered vector by vector")

    monkeypatch.setattr(np, "einsum", gathered)
    assert found(1 / 32) == expected
