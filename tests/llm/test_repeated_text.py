"""Repeated byte strings against a brute-force count of all windows."""

import random
import tracemalloc

import pyarrow as pa
from crashwx.llm.repeated_text import (_sort_suffixes, drop_repeats, maximal_repeats, repeat_groups, repeated_spans,
                                       without_spans)
from pyspark.sql import functions as F


def brute_force(texts, min_bytes):
    """Per text: the bytes outside every window that starts anywhere else too, and their runs."""
    seen = {}
    for i, text in enumerate(texts):
        for at in range(len(text) - min_bytes + 1):
            seen.setdefault(text[at:at + min_bytes], []).append((i, at))
    cut = [bytearray(len(t)) for t in texts]
    for places in seen.values():
        if len(places) > 1:
            for i, at in places:
                cut[i][at:at + min_bytes] = b"\1" * min_bytes
    return [bytes(b for b, c in zip(t, m) if not c) for t, m in zip(texts, cut)]


def made_up_texts():
    draw = random.Random(5)

    def words(n, letters="abcdé"):
        return "".join(draw.choice(letters) for _ in range(n))

    passage, other = words(90), words(45)
    return [None, "", "short", passage, words(30) + passage + words(20), other + words(9) + other,
            words(40) + passage[5:60] + words(3) + other[2:], "a" * 300, "x" + "ab" * 60, "ab" * 50 + "y",
            words(200), passage, passage[:-1] + "q", "ééé" + passage[30:] + "é" * 70,
            # Runs that stand nowhere else and are hardly longer than one window of 20 bytes.
            "-" * 21, "=" * 25, words(30) + "*" * 30 + words(30), "no " * 9, words(25) + "xyz" * 9 + words(5)]


def kept_bytes(spark, texts, min_bytes, **options):
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    spans = repeated_spans(repeat_groups(docs, min_bytes=min_bytes, **options))
    rows = docs.join(spans.withColumnRenamed("id", "doc_id"), "doc_id", "left").select(
        "doc_id", without_spans(F.coalesce("text", F.lit("")), F.col("spans")).alias("kept")).collect()
    return [bytes(r["kept"]) for r in sorted(rows)]


def test_matches_brute_force(spark):
    texts = made_up_texts()
    expected = brute_force([(t or "").encode() for t in texts], 20)
    assert kept_bytes(spark, texts, 20) == expected


def test_crowded_anchors_give_the_same_bytes(spark):
    texts = made_up_texts()
    expected = brute_force([(t or "").encode() for t in texts], 20)
    assert kept_bytes(spark, texts, 20, max_stretches=1) == expected


def test_all_occurrences_of_a_repeat_are_listed(spark):
    passage = "the same sentence in three places, "
    docs = spark.createDataFrame([(1, "one " + passage + "a"), (2, "two." + passage + "b"),
                                  (3, passage + "c")], "doc_id long, text string")
    rows = repeat_groups(docs, min_bytes=len(passage)).collect()
    assert {(r["id"], r["start"], r["length"]) for r in rows} == {(1, 4, 35), (2, 4, 35), (3, 0, 35)}
    assert len({r["repeat"] for r in rows}) == 1


def test_maximal_repeats_need_different_bytes_before():
    suffixes = [b"abcd1", b"abcd2", b"abx"]
    assert list(maximal_repeats(suffixes, [1, 1, 2], [1, 1, 1], 2)) == [(2, 0, 3)]
    assert list(maximal_repeats(suffixes, [1, 2, 2], [1, 1, 1], 2)) == [(4, 0, 2), (2, 0, 3)]


def test_columns_stay_and_characters_are_not_split(spark):
    docs = spark.createDataFrame([(1, "aé" + "b" * 12 + "é!", "x", None), (2, "cè" + "b" * 12 + "è?", None, 5),
                                  (None, "b" * 12, "null id", 1)],
                                 "doc_id long, text string, spans string, start int")
    rows = drop_repeats(docs, min_bytes=12).orderBy("doc_id").collect()
    # The first byte of the last accented letter is part of the repeat, so the letter goes with it.
    assert [tuple(r) for r in rows] == [(None, "b" * 12, "null id", 1), (1, "aé!", "x", None), (2, "cè?", None, 5)]


def test_rows_with_a_common_id_lose_only_their_own_repeats(spark):
    passage = "one passage that stands in two texts"
    texts = ["first " + passage, "nothing here repeats, so all of it has to stay as it is", passage + " last", "a copy said twice over",
             "a copy said twice over"]
    docs = spark.createDataFrame([("a", t, i) for i, t in enumerate(texts)], "doc_id string, text string, row int")
    rows = drop_repeats(docs, min_bytes=20).orderBy("row").collect()
    assert [r["text"] for r in rows] == ["first ", texts[1], " last", "", ""]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "doc_id long, text string")
    assert drop_repeats(docs).count() == 0


def test_one_crowded_anchor_is_sorted_in_little_memory():
    """Near-copies with one letter changed in each: nearly every suffix can begin a repeat."""
    draw = random.Random(3)
    passage = bytes(draw.randrange(97, 123) for _ in range(799))
    pieces = []
    for _ in range(600):
        at = draw.choice([*range(350), *range(450, 799)])
        pieces.append(passage[:at] + bytes([draw.randrange(97, 123)]) + passage[at + 1:])
    rows = pa.record_batch({"anchor": [1] * 600, "stretch": list(range(600)), "copies": [1] * 600, "piece": pieces})
    list(_sort_suffixes(iter([rows.slice(0, 2)]), 400))
    tracemalloc.start()
    found = sum(batch.num_rows for batch in _sort_suffixes(iter([rows]), 400))
    peak = tracemalloc.get_traced_memory()[1]
    tracemalloc.stop()
    assert found > 50_000
    assert peak < 60 * rows.nbytes
