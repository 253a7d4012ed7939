"""Collocations against a plain count of every phrase."""

import random
import re
from collections import Counter

import numpy as np
import pytest
from pyspark.sql import functions as F

from crashwx.llm import collocations


def plain(rows, min_count, absorbed=50):
    words, phrases, totals = Counter(), Counter(), Counter()
    for text, language in rows:
        language = language or "und"
        lowered = re.sub("[A-Z]", lambda m: m[0].lower(), text or "")
        for piece in re.split(r"[.,;:!?\x0A-\x0D]", lowered):
            found = re.findall(r"[^\x20\x09]+", piece)
            totals[language] += len(found)
            for size in (1, 2, 3):
                for i in range(len(found) - size + 1):
                    phrases[language, tuple(found[i:i + size])] += 1
    out = set()
    frequent = {key: a for key, a in phrases.items() if len(key[1]) > 1 and a >= min_count}
    longest = Counter()
    for (language, phrase), a in frequent.items():
        if len(phrase) == 3:
            for part in (phrase[:2], phrase[1:]):
                longest[language, part] = max(longest[language, part], a)
    for (language, phrase), a in frequent.items():
        if 100 * longest[language, phrase] >= absorbed * a and len(phrase) == 2:
            continue
        cuts = [(10**6 * a * a // (phrases[language, phrase[:k]] * phrases[language, phrase[k:]]), k)
                for k in range(1, len(phrase))]
        score, k = min(cuts)
        out.add((language, " ".join(phrase), a, phrases[language, phrase[:k]], phrases[language, phrase[k:]],
                 totals[language], score))
    return out


def rows_of(df):
    return {tuple(row) for row in df.collect()}


def test_equals_a_plain_count(spark, monkeypatch):
    monkeypatch.setattr(collocations, "SHARD_ENTRIES", 500)
    rng = random.Random(5)
    words = ["new", "york", "New", "é", "of", "the", "a b", "x" * 40, "york,", "the.", "of\n", "\tis", "#", "日本"]
    weights = [9, 9, 3, 1, 5, 9, 1, 1, 3, 2, 1, 1, 1, 2]
    rows = [(" ".join(rng.choices(words, weights, k=rng.randrange(1, 60))), rng.choice(["en", "de", None]))
            for _ in range(300)]
    rows += [(None, "en"), ("", "en"), (" .\n", None), ("single", "fr")] + [("good morning to you", "es")] * 12
    docs = spark.createDataFrame(rows, "text string, lang string").withColumn("words", F.lit(1)).repartition(5)
    found = collocations.collocations(docs, min_count=4)
    assert rows_of(found) == plain(rows, 4)


def test_ranks_and_ties(spark):
    rows = [("b c. a b. e f. e f", "en")] * 10
    best = collocations.top_collocations(spark.createDataFrame(rows, "text string, lang string"), per_language=2)
    assert [(r.rank, r.phrase, r.score) for r in best.orderBy("rank").collect()] == [(1, "e f", 10**6), (2, "a b", 500000)]


def test_empty_table(spark):
    docs = spark.createDataFrame([], "text string, lang string")
    assert collocations.top_collocations(docs).count() == 0


@pytest.mark.parametrize("width", [1, 2, 7, 16, 21, 33, 42])
def test_counters_belong_to_one_phrase(width):
    rng = np.random.default_rng(width)
    words = [rng.integers(0, 1 << width, 1000, dtype=np.uint64) for _ in range(3)]
    bits = collocations.half_bits(width)
    halves = collocations.permute(*collocations.pack_words(*words, width), bits)
    assert max(half.max() for half in halves) < 1 << bits
    back = collocations.unpack_words(*collocations.restore(*halves, bits), width)
    assert all((a == b).all() for a, b in zip(words, back))
