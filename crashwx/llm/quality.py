"""Document quality: counted rules and a language-model-free likelihood ratio, all in Spark SQL.

Words are runs of characters other than the ASCII blanks. Rules reject texts under 50 words and
texts of which over half the words lie in repeated three-word windows. The others are judged by how
much more likely their n-grams are in trusted documents than in the corpus at large:

    score = mean over the text's n-grams g of  log P(g | trusted) - log P(g | corpus)

The grams are single words and pairs of neighbouring word endings, where markup and symbols show.
Both multinomials count them by hash, so their size is fixed however large the corpus is. Every document is kept or rejected by the same threshold; nothing is drawn at random.

A null text counts as empty and fails the rules. Rows are judged one by one, so repeated rows and ids
get equal verdicts; further columns are carried along untouched.
"""

from __future__ import annotations

import json
from collections.abc import Callable

from pyspark.sql import Column, DataFrame
from pyspark.sql import functions as F

from crashwx.operators.sizing import stage

_BLANKS = r"[\x20\x09-\x0D]+"
_WORD_CHARACTER = r"[^\x20\x09-\x0D]"
BUCKETS = 1 << 14
#: Trusted documents that the target multinomial is fitted on at most, drawn by hash of their id.
MAX_TRUSTED = 100_000
MIN_SCORE = -0.5
PRIOR_GRAMS = 1000


def _let(value: Column, body: Callable[[Column], Column]) -> Column:
    """``body(value)`` with ``value`` computed once, wherever the optimizer moves the expression."""
    return F.get(F.transform(F.array(value), body), F.lit(0))


def _words(text: Column) -> Column:
    return F.array_remove(F.split(text, _BLANKS), "")


def _grams(words: Column) -> Column:
    """The buckets of every word and of every neighbouring pair of word endings."""
    def pair(word: Column, i: Column) -> Column:
        return F.xxhash64(F.substring(F.get(words, i - 1), -1, 1), F.substring(word, -1, 1))

    return F.concat(F.transform(words, lambda w: F.pmod(F.xxhash64(w), F.lit(BUCKETS))),
                    F.transform(words, lambda w, i: F.pmod(pair(w, i), F.lit(BUCKETS))))


def _repeated_words(words: Column) -> Column:
    """How many words lie in three-word windows that occur twice or more, from the words' hashes."""
    def covered(places: Column) -> Column:
        reach = F.transform(places, lambda p, i: F.least(F.lit(3), F.coalesce(F.get(places, i + 1) - p, F.lit(3))))
        return F.aggregate(reach, F.lit(0), lambda total, n: total + n)

    def places(windows: Column, again: Column) -> Column:
        at = F.transform(windows, lambda w, i: F.when(F.array_contains(again, w), i))
        return F.filter(at, lambda i: i.isNotNull())

    def sorted_places(windows: Column) -> Column:
        ordered = F.sort_array(F.transform(windows, lambda w, i: F.struct(w.alias("w"), i.alias("i"))))
        twice = _let(ordered, lambda o: F.filter(o, lambda x, i: (F.get(o, i - 1)["w"] == x["w"])
                                                 | (F.get(o, i + 1)["w"] == x["w"])))
        return F.sort_array(F.transform(twice, lambda x: x["i"]))

    def repeated(windows: Column) -> Column:
        again = _let(F.sort_array(windows), lambda o: F.array_distinct(
            F.filter(o, lambda w, i: F.get(o, i + 1) == w)))
        # A few repeated windows are looked up one by one; many are found by sorting with places.
        return _let(again, lambda found: _let(F.when(F.size(found) <= 12, places(windows, found))
                                              .otherwise(sorted_places(windows)), covered))

    windows = F.transform(F.slice(words, 3, F.greatest(F.size(words) - 2, F.lit(0))),
                          lambda w, i: F.xxhash64(F.get(words, i), F.get(words, i + 1), w))
    return _let(windows, lambda w: F.when(F.size(F.array_distinct(w)) == F.size(w), 0).otherwise(repeated(w)))


def measured(text: Column, weights: Column) -> Column:
    """What the verdict looks at, as a struct; a null text counts as empty.

    ``n_words``; ``word_chars``, the characters in words; ``n_symbols`` out of ``#*$%&|<>``;
    ``n_dup_lines``, lines with a word that equal an earlier line; ``n_repeat_words``, words in
    three-word windows found twice or more; ``score``, the mean of the grams' ``weights``.
    """
    text = F.coalesce(text, F.lit(""))
    lines = F.filter(F.split(text, "\n"), lambda line: line.rlike(_WORD_CHARACTER))

    def score(grams: Column) -> Column:
        total = F.aggregate(grams, F.lit(0.0), lambda n, g: n + F.get(weights, g.cast("int")))
        return F.when(F.size(grams) > 0, total / F.size(grams)).otherwise(0.0)

    return _let(_words(text), lambda words: F.struct(
        F.size(words).cast("long").alias("n_words"),
        F.length(F.array_join(words, "")).cast("long").alias("word_chars"),
        F.regexp_count(text, F.lit("[#*$%&|<>]")).cast("long").alias("n_symbols"),
        _let(lines, lambda own: F.size(own) - F.size(F.array_distinct(own))).cast("long").alias("n_dup_lines"),
        _let(F.transform(words, lambda w: F.xxhash64(w)), _repeated_words).cast("long").alias("n_repeat_words"),
        _let(_grams(words), score).alias("score")))


def gram_weights(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id",
                 text_column: str = "text", max_trusted: int = MAX_TRUSTED) -> list[float]:
    """For every bucket, the log ratio of its frequency in trusted documents to that in the corpus.

    ``trusted`` holds ids of documents to resemble. At most ``max_trusted`` of them (the smallest by
    hash) shape the target; the corpus counts cover all of ``docs``. Without trusted documents every
    weight is 0.
    """
    chosen = (trusted.select(F.col(id_column).alias("id")).filter("id IS NOT NULL").distinct()
              .orderBy(F.xxhash64("id"), "id").limit(max_trusted).withColumn("target", F.lit(1)))
    counts = stage(docs.select(F.col(id_column).alias("id"), F.col(text_column).alias("text"))
                   .join(F.broadcast(chosen), "id", "left")
                   # The outer form keeps the optimizer from computing the grams once more as a filter.
                   .select("target", F.explode_outer(_let(_words(F.col("text")), _grams)).alias("bucket"))
                   .groupBy("bucket").agg(F.count("*").alias("corpus"), F.count("target").alias("target"))
                   .filter("bucket IS NOT NULL"), "gram-counts")
    total = counts.agg(F.coalesce(F.sum("corpus"), F.lit(0)).alias("corpus"),
                       F.coalesce(F.sum("target"), F.lit(0)).alias("target")).first()

    # The target leans on the corpus as if it held PRIOR_GRAMS more grams distributed like it. One gram
    # more is added to both the found and the expected count: a rare gram that a small target lacks by
    # chance says little against a text, a common one that it lacks says much.
    corpus = F.col("corpus") / F.lit(max(1, total["corpus"]))
    weight = F.log((F.col("target") + PRIOR_GRAMS * corpus + 1) / ((total["target"] + PRIOR_GRAMS) * corpus + 1))
    weights = [0.0] * BUCKETS
    for row in counts.select("bucket", weight.alias("weight")).collect():  # a row a bucket at most
        weights[row["bucket"]] = round(row["weight"], 5)
    return weights


def verdict(text: Column, weights: list[float], min_score: float = MIN_SCORE) -> Column:
    """The counts of ``measured`` with ``base_failed`` and ``kept``, as a struct."""
    # Read from one text constant: an array of thousands of literals would be slow to plan.
    table = F.from_json(F.lit(json.dumps(weights)), "array<double>")

    def judged(seen: Column) -> Column:
        failed = (seen["n_words"] < 50) | (100 * seen["n_repeat_words"] > 50 * seen["n_words"])
        return F.struct(*[seen[name].alias(name) for name in (
            "n_words", "word_chars", "n_symbols", "n_dup_lines", "n_repeat_words", "score")],
            failed.alias("base_failed"), (~failed & (seen["score"] >= min_score)).alias("kept"))

    return _let(measured(text, table), judged)


def drop_low_quality(docs: DataFrame, trusted: DataFrame, id_column: str = "doc_id",
                     text_column: str = "text") -> DataFrame:
    """The documents that pass, with their columns as they are."""
    weights = gram_weights(docs, trusted, id_column, text_column)
    return docs.filter(verdict(F.col(text_column), weights)["kept"])
