"""Quality counts against plain Python, and the verdict on made-up junk."""

import random
import re

from crashwx.llm.quality import BUCKETS, drop_low_quality, gram_weights, verdict
from pyspark.sql import functions as F

WORD = re.compile(r"[^\x20\x09-\x0D]+")


def counts(text):
    text = text or ""
    words, lines = WORD.findall(text), [x for x in text.split("\n") if WORD.search(x)]
    windows = [tuple(words[i:i + 3]) for i in range(len(words) - 2)]
    covered = {i + k for i, w in enumerate(windows) if windows.count(w) > 1 for k in range(3)}
    return (len(words), sum(map(len, words)), len(re.findall(r"[#*$%&|<>]", text)), len(lines) - len(set(lines)), len(covered))


def test_counts_match_plain_python(spark):
    draw = random.Random(1)
    texts = [None, "", " \n\t", "a", "a b", "a b c", "a b c a b c", "é | ü x\n\né | ü x\n", "a " * 400,
             *[" ".join(draw.choice("abcdefg") for _ in range(n)) + "\nend\nend" for n in (10, 60, 300)],
             " ".join(f"w{i}" for i in range(900)) + " w1 w2 w3 w4"]
    docs = spark.createDataFrame(list(enumerate(texts)), "doc_id long, text string")
    rows = docs.select("doc_id", verdict(F.col("text"), [0.0] * BUCKETS).alias("v")).select("doc_id", "v.*").collect()
    for r in rows:
        own = (r["n_words"], r["word_chars"], r["n_symbols"], r["n_dup_lines"], r["n_repeat_words"])
        assert own == counts(texts[r["doc_id"]])
        assert r["base_failed"] == (own[0] < 50 or 100 * own[4] > 50 * own[0])
        assert r["kept"] == (not r["base_failed"])


def test_rare_words_do_not_count_as_junk_in_a_small_table(spark):
    draw = random.Random(3)

    def prose(end=""):
        return " ".join("".join(draw.choice(("ba", "ce", "di", "fo", "gu", "le", "mi", "no")) for _ in range(5)) + end for _ in range(150))

    # Made-up text of words that hardly occur twice; junk has a stray symbol at every word.
    docs = spark.createDataFrame([(i, prose("%%" if i % 10 == 0 else "")) for i in range(200)], "doc_id long, text string")
    kept = drop_low_quality(docs, docs.filter("doc_id % 10 IN (1, 2, 3)"))
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(200) if i % 10]


def test_junk_is_rejected_and_good_text_stays(spark):
    draw = random.Random(2)

    def prose(end=""):
        return " ".join(draw.choice(("alder", "birch", "cedar", "elm", "fir")) + str(draw.randrange(99)) + end for _ in range(150))

    # Made-up junk: every word carries a stray symbol.
    rows = [(i, prose("%%" if i % 10 == 0 else ""), "x") for i in range(200)]
    docs = spark.createDataFrame(rows, "doc_id long, text string, quality string")
    trusted = docs.filter("doc_id % 10 = 1")
    kept = drop_low_quality(docs, trusted)
    assert kept.columns == docs.columns
    assert sorted(r["doc_id"] for r in kept.collect()) == [i for i in range(200) if i % 10]
    assert set(gram_weights(docs, trusted.limit(0))) == {0.0}
    assert drop_low_quality(docs.limit(0), trusted.limit(0)).count() == 0
